-- Rows per link between exports whose key is NULL or unknown to the parent table.
SELECT 'raw_orders' AS child_table, 'customer_id' AS key_column, 'raw_customers' AS parent_table, COUNT(*) AS row_count,
       COUNT(*) FILTER (c.customer_id IS NULL) AS null_rows,
       COUNT(*) FILTER (c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers p WHERE p.customer_id = c.customer_id)) AS orphan_rows,
       COUNT(DISTINCT c.customer_id) FILTER (NOT EXISTS (SELECT 1 FROM raw_customers p WHERE p.customer_id = c.customer_id)) AS orphan_keys
FROM raw_orders c
UNION ALL
SELECT 'raw_order_items' AS child_table, 'order_id' AS key_column, 'raw_orders' AS parent_table, COUNT(*) AS row_count,
       COUNT(*) FILTER (c.order_id IS NULL) AS null_rows,
       COUNT(*) FILTER (c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)) AS orphan_rows,
       COUNT(DISTINCT c.order_id) FILTER (NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)) AS orphan_keys
FROM raw_order_items c
UNION ALL
SELECT 'raw_order_items' AS child_table, 'product_id' AS key_column, 'raw_products' AS parent_table, COUNT(*) AS row_count,
       COUNT(*) FILTER (c.product_id IS NULL) AS null_rows,
       COUNT(*) FILTER (c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = c.product_id)) AS orphan_rows,
       COUNT(DISTINCT c.product_id) FILTER (NOT EXISTS (SELECT 1 FROM raw_products p WHERE p.product_id = c.product_id)) AS orphan_keys
FROM raw_order_items c
UNION ALL
SELECT 'raw_deliveries' AS child_table, 'order_id' AS key_column, 'raw_orders' AS parent_table, COUNT(*) AS row_count,
       COUNT(*) FILTER (c.order_id IS NULL) AS null_rows,
       COUNT(*) FILTER (c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)) AS orphan_rows,
       COUNT(DISTINCT c.order_id) FILTER (NOT EXISTS (SELECT 1 FROM raw_orders p WHERE p.order_id = c.order_id)) AS orphan_keys
FROM raw_deliveries c
