-- One data quality line per export: rows, key, missing keys and repeated keys.
SELECT 'raw_orders' AS table_name, COUNT(*) AS row_count, 'order_id' AS key_column,
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS null_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, COUNT(*) AS row_count, 'customer_id' AS key_column,
       COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS null_count,
       COUNT(*) - COUNT(DISTINCT {'k': customer_id}) AS duplicate_count
FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, COUNT(*) AS row_count, 'product_id' AS key_column,
       COUNT(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS null_count,
       COUNT(*) - COUNT(DISTINCT {'k': product_id}) AS duplicate_count
FROM raw_products
UNION ALL
SELECT 'raw_order_items' AS table_name, COUNT(*) AS row_count, 'item_id' AS key_column,
       COUNT(*) FILTER (WHERE item_id IS NULL OR item_id = '') AS null_count,
       COUNT(*) - COUNT(DISTINCT {'k': item_id}) AS duplicate_count
FROM raw_order_items
UNION ALL
SELECT 'raw_deliveries' AS table_name, COUNT(*) AS row_count, 'delivery_id' AS key_column,
       COUNT(*) FILTER (WHERE delivery_id IS NULL OR delivery_id = '') AS null_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
