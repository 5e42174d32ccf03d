-- Monthly revenue per city and its running total, NULL month last.
WITH typed_orders AS (
    SELECT order_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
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
        ORDER BY order_date NULLS FIRST,
                 total_amount NULLS FIRST,
                 city NULLS FIRST) = 1
),
monthly AS (
    SELECT city, CAST(date_trunc('month', order_date) AS DATE) AS month,
           SUM(CAST(total_amount AS DECIMAL(38,10))) AS revenue
    FROM clean_orders
    GROUP BY ALL
)
SELECT city, month, CAST(revenue AS DOUBLE) AS monthly_revenue,
       CAST(SUM(revenue) OVER (PARTITION BY city ORDER BY month NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM monthly
