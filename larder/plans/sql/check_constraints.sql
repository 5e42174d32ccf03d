-- Bronze orders breaking each table rule: no order id, or an amount below zero.
WITH orders AS (
    SELECT json_extract_string(body, '$.order_id') AS order_id,
           json_extract_string(body, '$.total_amount') AS total_amount
    FROM landed_events
    WHERE feed = 'orders' AND try(json_valid(body)) AND json_type(body) = 'OBJECT'
)
SELECT 'order_id_not_null' AS rule, COUNT(*) FILTER (WHERE order_id IS NULL) AS violations FROM orders
UNION ALL
SELECT 'total_amount_non_negative',
       COUNT(*) FILTER (WHERE regexp_full_match(trim(total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                          AND TRY_CAST(trim(total_amount) AS DOUBLE) < 0)
FROM orders
