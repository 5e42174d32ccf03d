-- Products ranked by revenue within their category over cleaned lines with a known product.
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
           product_name,
           lower(category) AS category
    FROM raw_products
    WHERE product_id IS NOT NULL
),
clean_products AS (
    SELECT * FROM typed_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name NULLS FIRST,
                 category NULLS FIRST) = 1
),
per_product AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold,
           SUM(CAST(line_total AS DECIMAL(38,10))) AS revenue
    FROM clean_items GROUP BY product_id
)
SELECT p.category, p.product_id, p.product_name, r.units_sold, CAST(r.revenue AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY p.category ORDER BY r.revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM per_product r
JOIN clean_products p ON r.product_id = p.product_id
