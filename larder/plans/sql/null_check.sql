-- Per column of each export: values that are NULL or empty text, and whether there are none.
WITH counts AS (
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name,
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name,
       COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_date' AS column_name,
       COUNT(*) FILTER (WHERE order_date IS NULL OR order_date = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_time' AS column_name,
       COUNT(*) FILTER (WHERE order_time IS NULL OR order_time = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'status' AS column_name,
       COUNT(*) FILTER (WHERE status IS NULL OR status = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'total_amount' AS column_name,
       COUNT(*) FILTER (WHERE total_amount IS NULL OR total_amount = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'delivery_minutes' AS column_name,
       COUNT(*) FILTER (WHERE delivery_minutes IS NULL OR delivery_minutes = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'payment_method' AS column_name,
       COUNT(*) FILTER (WHERE payment_method IS NULL OR payment_method = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'city' AS column_name,
       COUNT(*) FILTER (WHERE city IS NULL OR city = '') AS null_count
FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name,
       COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS null_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'name' AS column_name,
       COUNT(*) FILTER (WHERE name IS NULL OR name = '') AS null_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'city' AS column_name,
       COUNT(*) FILTER (WHERE city IS NULL OR city = '') AS null_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'signup_date' AS column_name,
       COUNT(*) FILTER (WHERE signup_date IS NULL OR signup_date = '') AS null_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'membership_tier' AS column_name,
       COUNT(*) FILTER (WHERE membership_tier IS NULL OR membership_tier = '') AS null_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name,
       COUNT(*) FILTER (WHERE email IS NULL OR email = '') AS null_count
FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'phone' AS column_name,
       COUNT(*) FILTER (WHERE phone IS NULL OR phone = '') AS null_count
FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name,
       COUNT(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS null_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'product_name' AS column_name,
       COUNT(*) FILTER (WHERE product_name IS NULL OR product_name = '') AS null_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'category' AS column_name,
       COUNT(*) FILTER (WHERE category IS NULL OR category = '') AS null_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'unit_price' AS column_name,
       COUNT(*) FILTER (WHERE unit_price IS NULL OR unit_price = '') AS null_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'unit' AS column_name,
       COUNT(*) FILTER (WHERE unit IS NULL OR unit = '') AS null_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'supplier_name' AS column_name,
       COUNT(*) FILTER (WHERE supplier_name IS NULL OR supplier_name = '') AS null_count
FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'in_stock' AS column_name,
       COUNT(*) FILTER (WHERE in_stock IS NULL OR in_stock = '') AS null_count
FROM raw_products
UNION ALL
SELECT 'raw_order_items' AS table_name, 'item_id' AS column_name,
       COUNT(*) FILTER (WHERE item_id IS NULL OR item_id = '') AS null_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name,
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS null_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name,
       COUNT(*) FILTER (WHERE product_id IS NULL OR product_id = '') AS null_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'quantity' AS column_name,
       COUNT(*) FILTER (WHERE quantity IS NULL OR quantity = '') AS null_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'unit_price' AS column_name,
       COUNT(*) FILTER (WHERE unit_price IS NULL OR unit_price = '') AS null_count
FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'line_total' AS column_name,
       COUNT(*) FILTER (WHERE line_total IS NULL OR line_total = '') AS null_count
FROM raw_order_items
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'delivery_id' AS column_name,
       COUNT(*) FILTER (WHERE delivery_id IS NULL OR delivery_id = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'order_id' AS column_name,
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'agent_id' AS column_name,
       COUNT(*) FILTER (WHERE agent_id IS NULL OR agent_id = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'agent_name' AS column_name,
       COUNT(*) FILTER (WHERE agent_name IS NULL OR agent_name = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'city' AS column_name,
       COUNT(*) FILTER (WHERE city IS NULL OR city = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'pickup_time' AS column_name,
       COUNT(*) FILTER (WHERE pickup_time IS NULL OR pickup_time = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'drop_time' AS column_name,
       COUNT(*) FILTER (WHERE drop_time IS NULL OR drop_time = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'delivery_minutes' AS column_name,
       COUNT(*) FILTER (WHERE delivery_minutes IS NULL OR delivery_minutes = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'distance_km' AS column_name,
       COUNT(*) FILTER (WHERE distance_km IS NULL OR distance_km = '') AS null_count
FROM raw_deliveries
UNION ALL
SELECT 'raw_deliveries' AS table_name, 'rating' AS column_name,
       COUNT(*) FILTER (WHERE rating IS NULL OR rating = '') AS null_count
FROM raw_deliveries
)
SELECT table_name, column_name, null_count, null_count = 0 AS valid FROM counts
