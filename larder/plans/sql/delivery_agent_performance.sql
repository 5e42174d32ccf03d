-- Per delivery agent: deliveries, share within 15 minutes, mean minutes and rating.
WITH typed_deliveries AS (
    SELECT delivery_id,
           agent_id,
           agent_name,
           CASE WHEN regexp_full_match(trim(delivery_minutes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                 AND TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)))
                THEN TRY_CAST(TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)) AS INTEGER) END AS delivery_minutes,
           CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating
    FROM raw_deliveries
    WHERE delivery_id IS NOT NULL
),
clean_deliveries AS (
    SELECT * FROM typed_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY delivery_id
        ORDER BY agent_id NULLS FIRST,
                 agent_name NULLS FIRST,
                 delivery_minutes NULLS FIRST,
                 rating NULLS FIRST) = 1
),
per_agent AS (
    SELECT agent_id, agent_name, COUNT(*) AS total_deliveries,
           COUNT(*) FILTER (WHERE delivery_minutes <= 15) AS within_sla,
           avg(delivery_minutes) AS avg_minutes, avg(rating) AS avg_rating
    FROM clean_deliveries
    GROUP BY agent_id, agent_name
)
SELECT agent_id, agent_name, total_deliveries, within_sla,
       CAST(round(CAST(within_sla AS DECIMAL(22,4)) * 100 / CAST(total_deliveries AS DECIMAL(22,4)), 2) AS DOUBLE) AS sla_percentage,
       avg_minutes, avg_rating
FROM per_agent
