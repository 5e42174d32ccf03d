-- Every cleaned order line with its product's name, category and list price.
WITH typed_items AS (
    SELECT item_id,
           order_id,
           product_id,
           CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                 AND TRY_CAST(trim(quantity) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(quantity) AS DECIMAL(38,10)))
                THEN TRY_CAST(TRY_CAST(trim(quantity) AS DECIMAL(38,10)) AS INTEGER) END AS quantity,
           CASE WHEN regexp_full_match(trim(line_total), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(line_total) AS DOUBLE) END AS line_total
    FROM raw_order_items
    WHERE item_id IS NOT NULL
),
clean_items AS (
    SELECT * FROM typed_items
    QUALIFY row_number() OVER (
        PARTITION BY item_id
        ORDER BY order_id NULLS FIRST,
                 product_id NULLS FIRST,
                 quantity NULLS FIRST,
                 line_total NULLS FIRST) = 1
),
typed_products AS (
    SELECT product_id,
           product_name,
           lower(category) AS category,
           CASE WHEN regexp_full_match(trim(unit_price), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(unit_price) AS DOUBLE) END AS unit_price
    FROM raw_products
    WHERE product_id IS NOT NULL
),
clean_products AS (
    SELECT * FROM typed_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name NULLS FIRST,
                 category NULLS FIRST,
                 unit_price NULLS FIRST) = 1
)
SELECT i.item_id, i.order_id, i.product_id, i.quantity, i.line_total,
       p.product_name, p.category, p.unit_price
FROM clean_items i
LEFT JOIN clean_products p ON i.product_id = p.product_id
