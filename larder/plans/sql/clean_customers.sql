-- Silver customers: no NULL ids, title-cased city, repeats kept.
SELECT customer_id, name, CASE WHEN city IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END AS city, signup_date, membership_tier, email, phone,
       current_date AS processing_date
FROM raw_customers
WHERE customer_id IS NOT NULL
