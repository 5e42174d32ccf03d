-- Units sold and revenue per product category of cleaned lines with a known product.
WITH typed_items AS (
    SELECT item_id,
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
        ORDER BY product_id NULLS FIRST,
                 quantity NULLS FIRST,
                 line_total NULLS FIRST) = 1
),
typed_products AS (
    SELECT product_id,
           lower(category) AS category
    FROM raw_products
    WHERE product_id IS NOT NULL
),
clean_products AS (
    SELECT * FROM typed_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY category NULLS FIRST) = 1
)
SELECT p.category,
       CAST(SUM(i.quantity) AS BIGINT) AS total_units_sold,
       CAST(SUM(CAST(i.line_total AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM clean_items i
JOIN clean_products p ON i.product_id = p.product_id
GROUP BY p.category
ORDER BY total_revenue DESC NULLS LAST, p.category NULLS LAST
