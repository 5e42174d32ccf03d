-- Rows of each bronze table: landed lines of the feed that are JSON objects.
WITH feeds(feed) AS (VALUES ('orders'), ('customers'), ('products'), ('order_items'), ('deliveries'))
SELECT f.feed, COUNT(l.body) AS row_count
FROM feeds f
LEFT JOIN (SELECT feed, body FROM landed_events WHERE try(json_valid(body)) AND json_type(body) = 'OBJECT') l ON l.feed = f.feed
GROUP BY f.feed
