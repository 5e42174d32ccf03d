-- Every top-level field of the order feed's JSON-object lines, as text, with when it first landed.
WITH fields AS (
    SELECT unnest(json_keys(body)) AS field_name, landed_at
    FROM landed_events
    WHERE feed = 'orders' AND try(json_valid(body)) AND json_type(body) = 'OBJECT'
)
SELECT field_name, 'string' AS data_type, min(landed_at) AS first_landed_at
FROM fields
GROUP BY field_name
