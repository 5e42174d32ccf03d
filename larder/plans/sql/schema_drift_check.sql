-- Order-feed fields outside the expected list, and expected fields no line carries.
WITH expected(column_name) AS (
    VALUES ('order_id'), ('customer_id'), ('order_date'), ('order_time'), ('status'), ('total_amount'),
           ('delivery_minutes'), ('payment_method'), ('city'), ('event_timestamp'), ('event_time'), ('ingest_date')
),
holding AS (
    SELECT column_name, COUNT(*) AS lines, min(landed_at) AS first_landed_at
    FROM (SELECT unnest(json_keys(body)) AS column_name, landed_at
          FROM landed_events WHERE feed = 'orders' AND try(json_valid(body)) AND json_type(body) = 'OBJECT')
    GROUP BY column_name
)
SELECT h.column_name, 'extra' AS problem, h.lines, h.first_landed_at
FROM holding h WHERE h.column_name NOT IN (SELECT column_name FROM expected)
UNION ALL
SELECT e.column_name, 'missing', 0, NULL
FROM expected e WHERE e.column_name NOT IN (SELECT column_name FROM holding)
