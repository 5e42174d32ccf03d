-- Orders per month of the raw export and the change from the previous month with rows.
WITH monthly AS (
    SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END) AS DATE) AS month,
           COUNT(order_id) AS order_count
    FROM raw_orders
    GROUP BY ALL
)
SELECT month, order_count,
       LAG(order_count) OVER (ORDER BY month NULLS LAST) AS prev_month_count,
       order_count - LAG(order_count) OVER (ORDER BY month NULLS LAST) AS change
FROM monthly
ORDER BY month NULLS LAST
