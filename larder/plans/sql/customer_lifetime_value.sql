-- Per customer: orders, total and mean spend, first and last order dates.
WITH typed_orders AS (
    SELECT order_id,
           customer_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount
    FROM raw_orders
    WHERE order_id IS NOT NULL
),
clean_orders AS (
    SELECT * FROM typed_orders
    WHERE total_amount IS NULL OR total_amount >= 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY customer_id NULLS FIRST,
                 order_date NULLS FIRST,
                 total_amount NULLS FIRST) = 1
)
SELECT customer_id,
       COUNT(*) AS total_orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_spend,
       CAST(SUM(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) / COUNT(total_amount) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM clean_orders
GROUP BY customer_id
