-- Row changes the correction merge makes: inserts, deletes, and update before and after images.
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
),
updates AS (
    SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date, order_time,
           lower(status) AS status, CASE WHEN regexp_full_match(trim(total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(total_amount) AS DOUBLE) END AS total_amount,
           delivery_minutes, payment_method, city, updated_at
    FROM order_updates
),
merged AS (
    SELECT * FROM updates
    UNION ALL
    SELECT t.*, CAST(NULL AS TIMESTAMPTZ) AS updated_at
    FROM clean_orders t
    WHERE NOT EXISTS (SELECT 1 FROM updates u WHERE u.order_id IS NOT DISTINCT FROM t.order_id)
),
before AS (SELECT * FROM clean_orders),
after AS (SELECT order_id, customer_id, order_date, order_time, status, total_amount, delivery_minutes, payment_method, city FROM merged)
SELECT a.order_id, a.customer_id, a.order_date, a.order_time, a.status, a.total_amount, a.delivery_minutes, a.payment_method, a.city, 'insert' AS _change_type
FROM after a WHERE NOT EXISTS (SELECT 1 FROM before b WHERE b.order_id IS NOT DISTINCT FROM a.order_id)
UNION ALL
SELECT b.order_id, b.customer_id, b.order_date, b.order_time, b.status, b.total_amount, b.delivery_minutes, b.payment_method, b.city, 'delete'
FROM before b WHERE NOT EXISTS (SELECT 1 FROM after a WHERE a.order_id IS NOT DISTINCT FROM b.order_id)
UNION ALL
SELECT b.order_id, b.customer_id, b.order_date, b.order_time, b.status, b.total_amount, b.delivery_minutes, b.payment_method, b.city, 'update_preimage'
FROM before b JOIN after a ON a.order_id IS NOT DISTINCT FROM b.order_id WHERE NOT (b.order_id IS NOT DISTINCT FROM a.order_id AND b.customer_id IS NOT DISTINCT FROM a.customer_id AND b.order_date IS NOT DISTINCT FROM a.order_date AND b.order_time IS NOT DISTINCT FROM a.order_time AND b.status IS NOT DISTINCT FROM a.status AND b.total_amount IS NOT DISTINCT FROM a.total_amount AND b.delivery_minutes IS NOT DISTINCT FROM a.delivery_minutes AND b.payment_method IS NOT DISTINCT FROM a.payment_method AND b.city IS NOT DISTINCT FROM a.city)
UNION ALL
SELECT a.order_id, a.customer_id, a.order_date, a.order_time, a.status, a.total_amount, a.delivery_minutes, a.payment_method, a.city, 'update_postimage'
FROM before b JOIN after a ON a.order_id IS NOT DISTINCT FROM b.order_id WHERE NOT (b.order_id IS NOT DISTINCT FROM a.order_id AND b.customer_id IS NOT DISTINCT FROM a.customer_id AND b.order_date IS NOT DISTINCT FROM a.order_date AND b.order_time IS NOT DISTINCT FROM a.order_time AND b.status IS NOT DISTINCT FROM a.status AND b.total_amount IS NOT DISTINCT FROM a.total_amount AND b.delivery_minutes IS NOT DISTINCT FROM a.delivery_minutes AND b.payment_method IS NOT DISTINCT FROM a.payment_method AND b.city IS NOT DISTINCT FROM a.city)
