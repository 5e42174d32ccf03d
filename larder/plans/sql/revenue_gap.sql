-- The steps from revenue by order to revenue by product, over cleaned orders and lines.
WITH typed_orders AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN trim(total_amount)::DECIMAL(38,10) END AS paid
  FROM raw_orders WHERE order_id IS NOT NULL
), o AS (
  SELECT * FROM typed_orders WHERE paid IS NULL OR paid >= 0
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY paid NULLS FIRST) = 1
), typed_items AS (
  SELECT item_id, order_id, product_id,
         CASE WHEN regexp_full_match(trim(line_total), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN trim(line_total)::DECIMAL(38,10) END AS line_total
  FROM raw_order_items WHERE item_id IS NOT NULL
), i AS (
  SELECT order_id, product_id, coalesce(line_total, 0) AS worth FROM typed_items
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, line_total NULLS FIRST) = 1
), l AS (
  SELECT i.*, i.order_id IN (SELECT order_id FROM o) AS ordered, i.product_id IN (SELECT product_id FROM raw_products) AS known FROM i
), b AS (
  SELECT o.*, t.worth, t.order_id IS NOT NULL AS listed
  FROM o LEFT JOIN (SELECT order_id, sum(worth) AS worth FROM l GROUP BY order_id) t USING (order_id)
)
SELECT 'order_revenue' AS cause, count(*) AS records, coalesce(sum(paid), 0)::DOUBLE AS amount FROM b
UNION ALL SELECT 'orders_without_lines', count(*), coalesce(-sum(paid), 0)::DOUBLE FROM b WHERE NOT listed
UNION ALL SELECT 'orders_without_amount', count(*), coalesce(sum(worth), 0)::DOUBLE FROM b WHERE listed AND paid IS NULL
UNION ALL SELECT 'charges_beyond_lines', count(*), coalesce(sum(worth - paid), 0)::DOUBLE FROM b WHERE listed AND paid IS NOT NULL
UNION ALL SELECT 'lines_without_order', count(*), coalesce(sum(worth), 0)::DOUBLE FROM l WHERE ordered IS NOT TRUE
UNION ALL SELECT 'lines_without_product', count(*), coalesce(-sum(worth), 0)::DOUBLE FROM l WHERE known IS NOT TRUE
UNION ALL SELECT 'product_revenue', count(*), coalesce(sum(worth), 0)::DOUBLE FROM l WHERE known
