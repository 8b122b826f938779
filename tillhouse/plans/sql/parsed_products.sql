-- Every raw product row, with its cells also read as numbers or times.
SELECT
    *,
    CASE WHEN regexp_full_match(COLUMNS('^product_.*_(?:length|qty|g|cm)$'),
            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(COLUMNS('^product_.*_(?:length|qty|g|cm)$')) AS DOUBLE)
    END AS "number_\0"
FROM raw_products
