-- Orders, revenue and share of all revenue per payment method.
WITH typed_orders AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
           payment_method
    FROM raw_orders
    WHERE order_id IS NOT NULL
),
clean_orders AS (
    SELECT * FROM typed_orders
    WHERE total_amount IS NULL OR total_amount >= 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY total_amount NULLS FIRST,
                 payment_method NULLS FIRST) = 1
),
per_method AS (
    SELECT payment_method, COUNT(*) AS total_orders,
           SUM(CAST(total_amount AS DECIMAL(38,10))) AS revenue
    FROM clean_orders GROUP BY payment_method
)
SELECT payment_method, total_orders, CAST(revenue AS DOUBLE) AS total_revenue,
       CAST(round(CAST(revenue AS DECIMAL(22,4)) * 100 / CAST((SELECT SUM(revenue) FROM per_method) AS DECIMAL(22,4)), 2) AS DOUBLE) AS revenue_pct
FROM per_method
