-- Customers per month of first order, and how many ordered in the latest month.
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
),
per_customer AS (
    SELECT customer_id, min(order_date) AS first_date, max(order_date) AS last_date
    FROM clean_orders GROUP BY customer_id
),
latest AS (SELECT date_trunc('month', max(last_date)) AS latest_month FROM per_customer)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS acquisition_month,
       COUNT(customer_id) AS customers_acquired,
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL
                          AND date_trunc('month', last_date) = latest.latest_month) AS still_active
FROM per_customer, latest
GROUP BY ALL
ORDER BY acquisition_month NULLS LAST
