-- Spend per customer, name and order city on the raw exports, ranked in the city.
WITH spend AS (
    SELECT o.customer_id, c.name, o.city,
           SUM(CAST(CASE WHEN regexp_full_match(trim(o.total_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(o.total_amount) AS DOUBLE) END AS DECIMAL(38,10))) AS total
    FROM raw_orders o
    JOIN raw_customers c ON o.customer_id = c.customer_id
    GROUP BY ALL
)
SELECT customer_id, name, city, CAST(total AS DOUBLE) AS total_order_amount,
       CAST(rank() OVER (PARTITION BY city ORDER BY total DESC NULLS LAST) AS INTEGER) AS city_rank
FROM spend
