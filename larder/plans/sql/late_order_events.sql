-- Per UTC landing month: live order events, those landed a day or more late, and the largest delay.
WITH live AS (
    SELECT landed_at,
           CASE WHEN regexp_full_match(json_extract_string(body, '$.event_time'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(replace(json_extract_string(body, '$.event_time'), 'T', ' ') AS TIMESTAMP) END AS event_ts
    FROM landed_events
    WHERE feed = 'orders' AND try(json_valid(body)) AND json_type(body) = 'OBJECT'
),
per_month AS (
    SELECT CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS landed_month,
           COUNT(*) AS live_events,
           COUNT(*) FILTER (WHERE epoch_us(timezone('UTC', landed_at)) - epoch_us(event_ts) >= 86400000000) AS late_events,
           max(epoch_us(timezone('UTC', landed_at)) - epoch_us(event_ts)) AS max_delay
    FROM live
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT landed_month, live_events, late_events,
       CAST(round(CAST(late_events AS DECIMAL(22,4)) * 100 / CAST(live_events AS DECIMAL(22,4)), 2) AS DOUBLE) AS late_pct,
       CAST(floor(max_delay / 86400000000) AS INTEGER) AS max_days_late
FROM per_month
ORDER BY landed_month
