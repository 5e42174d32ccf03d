-- Per city: deliveries, those within 15 minutes, and their percentage.
WITH typed_deliveries AS (
    SELECT delivery_id,
           city,
           CASE WHEN regexp_full_match(trim(delivery_minutes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                 AND TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)))
                THEN TRY_CAST(TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)) AS INTEGER) END AS delivery_minutes
    FROM raw_deliveries
    WHERE delivery_id IS NOT NULL
),
clean_deliveries AS (
    SELECT * FROM typed_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id
        ORDER BY city NULLS FIRST,
                 delivery_minutes NULLS FIRST) = 1
),
per_city AS (
    SELECT city, COUNT(*) AS total_deliveries,
           COUNT(*) FILTER (WHERE delivery_minutes <= 15) AS within_sla
    FROM clean_deliveries
    GROUP BY city
)
SELECT city, total_deliveries, within_sla,
       CAST(round(CAST(within_sla AS DECIMAL(22,4)) * 100 / CAST(total_deliveries AS DECIMAL(22,4)), 2) AS DOUBLE) AS sla_percentage
FROM per_city
