-- Per column of each export: type, NULL count, and the table's rows, columns and repeated keys.
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE order_date IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_time' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE order_time IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'status' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE status IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'total_amount' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE total_amount IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'delivery_minutes' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE delivery_minutes IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'payment_method' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE payment_method IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'city' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE city IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(9 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': order_id}) AS duplicate_count
FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': customer_id}) AS duplicate_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'name' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE name IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': customer_id}) AS duplicate_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'city' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE city IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': customer_id}) AS duplicate_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'signup_date' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE signup_date IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': customer_id}) AS duplicate_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'membership_tier' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE membership_tier IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': customer_id}) AS duplicate_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE email IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': customer_id}) AS duplicate_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'phone' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE phone IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': customer_id}) AS duplicate_count
FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': product_id}) AS duplicate_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE product_name IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': product_id}) AS duplicate_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'category' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE category IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': product_id}) AS duplicate_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'unit_price' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE unit_price IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': product_id}) AS duplicate_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'unit' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE unit IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': product_id}) AS duplicate_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'supplier_name' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE supplier_name IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': product_id}) AS duplicate_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'in_stock' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE in_stock IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': product_id}) AS duplicate_count
FROM raw_products
UNION ALL
SELECT 'raw_order_items' AS table_name, 'item_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE item_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(6 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': item_id}) AS duplicate_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(6 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': item_id}) AS duplicate_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(6 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': item_id}) AS duplicate_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'quantity' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE quantity IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(6 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': item_id}) AS duplicate_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'unit_price' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE unit_price IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(6 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': item_id}) AS duplicate_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'line_total' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE line_total IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(6 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': item_id}) AS duplicate_count
FROM raw_order_items
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'delivery_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE delivery_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'order_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'agent_id' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE agent_id IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'agent_name' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE agent_name IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'city' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE city IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'pickup_time' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE pickup_time IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'drop_time' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE drop_time IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'delivery_minutes' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE delivery_minutes IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'distance_km' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE distance_km IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'rating' AS column_name, 'string' AS data_type,
       COUNT(*) FILTER (WHERE rating IS NULL) AS null_count,
       COUNT(*) AS row_count, CAST(10 AS INTEGER) AS column_count,
       COUNT(*) - COUNT(DISTINCT {'k': delivery_id}) AS duplicate_count
FROM raw_deliveries
