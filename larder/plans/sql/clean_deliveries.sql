-- Silver deliveries: typed minutes, distance and rating, dates and UTC instants, one row per delivery.
WITH typed AS (
    SELECT delivery_id, order_id, agent_id, agent_name, city,
           CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(substr(pickup_time, 1, 10) AS DATE) END AS pickup_time,
           CASE WHEN regexp_full_match(drop_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(substr(drop_time, 1, 10) AS DATE) END AS drop_time,
           CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(pickup_time, 'T', ' ') AS TIMESTAMP) END AS pickup_ts,
           CASE WHEN regexp_full_match(drop_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(replace(drop_time, 'T', ' ') AS TIMESTAMP) END AS drop_ts,
           CASE WHEN regexp_full_match(trim(delivery_minutes), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                 AND TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)))
                THEN TRY_CAST(TRY_CAST(trim(delivery_minutes) AS DECIMAL(38,10)) AS INTEGER) END AS delivery_minutes,
           CASE WHEN regexp_full_match(trim(distance_km), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(distance_km) AS DOUBLE) END AS distance_km,
           CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating
    FROM raw_deliveries
    WHERE delivery_id IS NOT NULL
)
SELECT *, current_date AS processing_date FROM typed
QUALIFY row_number() OVER (
    PARTITION BY delivery_id
    ORDER BY order_id NULLS FIRST,
                 agent_id NULLS FIRST,
                 agent_name NULLS FIRST,
                 city NULLS FIRST,
                 pickup_time NULLS FIRST,
                 drop_time NULLS FIRST,
                 pickup_ts NULLS FIRST,
                 drop_ts NULLS FIRST,
                 delivery_minutes NULLS FIRST,
                 distance_km NULLS FIRST,
                 rating NULLS FIRST) = 1
