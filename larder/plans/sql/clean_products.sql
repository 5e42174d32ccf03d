-- Silver products: numeric price, lower-case category, boolean stock flag, one row per product.
WITH typed_products AS (
    SELECT product_id,
           product_name,
           lower(category) AS category,
           CASE WHEN regexp_full_match(trim(unit_price), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim(unit_price) AS DOUBLE) END AS unit_price,
           unit,
           supplier_name,
           CASE WHEN in_stock IN ('True', 'true', '1') THEN TRUE WHEN in_stock IN ('False', 'false', '0') THEN FALSE END AS in_stock
    FROM raw_products
    WHERE product_id IS NOT NULL
),
clean_products AS (
    SELECT * FROM typed_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY product_name NULLS FIRST,
                 category NULLS FIRST,
                 unit_price NULLS FIRST,
                 unit NULLS FIRST,
                 supplier_name NULLS FIRST,
                 in_stock NULLS FIRST) = 1
)
SELECT *, current_date AS processing_date FROM clean_products
