WITH held AS (
  SELECT DISTINCT order_id, product_id FROM raw_order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), singles AS (
  SELECT product_id, count(*) AS orders FROM held GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs
JOIN singles a ON a.product_id = product_a
JOIN singles b ON b.product_id = product_b
