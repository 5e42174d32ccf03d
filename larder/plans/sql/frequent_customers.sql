-- Customers with at least four orders on the raw export, with their delivered count.
SELECT customer_id, COUNT(order_id) AS total_orders,
       COUNT(*) FILTER (WHERE status = 'DELIVERED') AS delivered_count
FROM raw_orders
GROUP BY customer_id
HAVING COUNT(order_id) >= 4
ORDER BY total_orders DESC, customer_id NULLS LAST
