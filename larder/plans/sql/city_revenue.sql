-- Orders, revenue and mean order value per city over cleaned orders.
WITH typed_orders AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
           city
    FROM raw_orders
    WHERE order_id IS NOT NULL
),
clean_orders AS (
    SELECT * FROM typed_orders
    WHERE total_amount IS NULL OR total_amount >= 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY total_amount NULLS FIRST,
                 city NULLS FIRST) = 1
)
SELECT city,
       COUNT(*) AS total_orders,
       CAST(SUM(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) / COUNT(total_amount) AS avg_order_value
FROM clean_orders
GROUP BY city
