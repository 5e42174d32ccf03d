-- Top three (customer, city) pairs per city by order count, ties included.
WITH typed_orders AS (
    SELECT order_id,
           customer_id,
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
        ORDER BY customer_id NULLS FIRST,
                 total_amount NULLS FIRST,
                 city NULLS FIRST) = 1
),
counts AS (
    SELECT city, customer_id, COUNT(*) AS order_count FROM clean_orders GROUP BY ALL
),
ranked AS (
    SELECT city, customer_id, order_count,
           CAST(rank() OVER (PARTITION BY city ORDER BY order_count DESC) AS INTEGER) AS city_rank
    FROM counts
)
SELECT * FROM ranked WHERE city_rank <= 3
