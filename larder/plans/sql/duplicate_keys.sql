-- Repeated key values per export; NULL keys count as one value.
SELECT 'raw_orders' AS table_name, 'order_id' AS key_column,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count FROM raw_orders
UNION ALL
SELECT 'raw_customers', 'customer_id', COUNT(*) - COUNT(DISTINCT {'k': customer_id}) FROM raw_customers
UNION ALL
SELECT 'raw_products', 'product_id', COUNT(*) - COUNT(DISTINCT {'k': product_id}) FROM raw_products
UNION ALL
SELECT 'raw_order_items', 'item_id', COUNT(*) - COUNT(DISTINCT {'k': item_id}) FROM raw_order_items
UNION ALL
SELECT 'raw_deliveries', 'delivery_id', COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) FROM raw_deliveries
