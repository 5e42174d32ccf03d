WITH cells AS (
  SELECT 'raw_orders' AS table_name, column_name, v
  FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_orders) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'raw_customers', column_name, v
  FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_customers) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'raw_products', column_name, v
  FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_products) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'raw_order_items', column_name, v
  FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_order_items) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL
  SELECT 'raw_deliveries', column_name, v
  FROM (UNPIVOT (SELECT coalesce(COLUMNS(*), '') FROM raw_deliveries) ON COLUMNS(*) INTO NAME column_name VALUE v)
), trimmed AS (
  SELECT table_name, column_name, nullif(trim(v, ' '), '') AS v FROM cells
), judged AS (
  SELECT table_name, column_name,
    bool_and(regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) AS is_bigint,
    bool_and(regexp_full_match(v, '-?([0-9]+([.][0-9]+)?|[.][0-9]+)')) AS is_double,
    bool_and(lower(v) IN ('true', 'false')) AS is_boolean,
    bool_and(regexp_full_match(v, '\d{4}-\d{2}-\d{2}') AND try_cast(v AS DATE) IS NOT NULL) FILTER (v IS NOT NULL) AS is_date,
    bool_and(regexp_full_match(v, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND try_cast(v[1:10] AS DATE) IS NOT NULL) FILTER (v IS NOT NULL) AS is_timestamp
  FROM trimmed GROUP BY ALL
)
SELECT table_name, column_name,
       CASE WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double' WHEN is_boolean THEN 'boolean'
            WHEN is_date THEN 'date' WHEN is_timestamp THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM judged
