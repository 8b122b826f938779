SELECT
    p.product_id,
    p.product_category_name,
    t.product_category_name_english,
    p.* EXCLUDE (product_id, product_category_name)
FROM untranslated_products AS p
LEFT JOIN raw_product_category_translation AS t
    ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
