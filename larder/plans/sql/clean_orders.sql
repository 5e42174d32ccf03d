-- Silver orders: no NULL ids or negative amounts, typed, one row per order id.
WITH typed_orders AS (
    SELECT order_id,
           customer_id,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
           order_time,
           lower(status) AS status,
           CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
           delivery_minutes,
           payment_method,
           city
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
                 order_time NULLS FIRST,
                 status NULLS FIRST,
                 total_amount NULLS FIRST,
                 delivery_minutes NULLS FIRST,
                 payment_method NULLS FIRST,
                 city NULLS FIRST) = 1
)
SELECT *, current_date AS processing_date FROM clean_orders
