-- Orders whose latest status contradicts the delivery records.
WITH stated AS (
    SELECT order_id, LOWER(TRIM(status)) AS status FROM order_updates
    UNION
    SELECT order_id, LOWER(TRIM(status)) FROM raw_orders o
    WHERE NOT EXISTS (SELECT 1 FROM order_updates u WHERE u.order_id = o.order_id)
), counted AS (
    SELECT s.order_id, s.status,
           (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw_deliveries) d WHERE d.order_id = s.order_id) AS deliveries
    FROM stated s WHERE s.order_id IS NOT NULL
)
SELECT order_id, 'cancelled_but_delivered' AS problem, deliveries FROM counted WHERE status = 'cancelled' AND deliveries > 0
UNION ALL
SELECT order_id, 'pending_but_delivered', deliveries FROM counted WHERE status = 'pending' AND deliveries > 0
UNION ALL
SELECT order_id, 'delivered_without_record', deliveries FROM counted WHERE status = 'delivered' AND deliveries = 0
