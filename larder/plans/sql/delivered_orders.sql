-- Bronze orders whose status text is exactly DELIVERED, with customer and amount as sent.
SELECT json_extract_string(body, '$.order_id') AS order_id,
       json_extract_string(body, '$.customer_id') AS customer_id,
       json_extract_string(body, '$.total_amount') AS total_amount
FROM landed_events
WHERE feed = 'orders' AND try(json_valid(body)) AND json_type(body) = 'OBJECT'
  AND json_extract_string(body, '$.status') = 'DELIVERED'
