-- Rows of every input table.
SELECT 'raw_orders' AS table_name, COUNT(*) AS row_count FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, COUNT(*) AS row_count FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, COUNT(*) AS row_count FROM raw_products
UNION ALL
SELECT 'raw_order_items' AS table_name, COUNT(*) AS row_count FROM raw_order_items
UNION ALL
SELECT 'raw_deliveries' AS table_name, COUNT(*) AS row_count FROM raw_deliveries
UNION ALL
SELECT 'landed_events' AS table_name, COUNT(*) AS row_count FROM landed_events
UNION ALL
SELECT 'landing_notices' AS table_name, COUNT(*) AS row_count FROM landing_notices
UNION ALL
SELECT 'order_updates' AS table_name, COUNT(*) AS row_count FROM order_updates
