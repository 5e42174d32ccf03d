WITH live AS (
  SELECT DISTINCT body FROM landed_events
  WHERE feed = 'orders' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND regexp_full_match(body ->> '$.event_time', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([.]\d{1,6})?')
)
SELECT body ->> '$.city' AS city,
       date_trunc('hour', (body ->> '$.event_time')::TIMESTAMP) AS hour_start,
       count(*) AS orders,
       sum(CASE WHEN regexp_full_match(trim(body ->> '$.total_amount'), '[+-]?(\d+[.]?\d*|[.]\d+)')
                THEN (body ->> '$.total_amount')::DECIMAL(38,10) END)::DOUBLE AS order_value
FROM live
WHERE try_cast(body ->> '$.event_time' AS TIMESTAMP) IS NOT NULL
GROUP BY ALL
