SELECT
    coalesce(p.category, t.category) AS product_category_name,
    CASE
        WHEN p.n IS NULL THEN 'unused'
        WHEN coalesce(n_names, 0) = 0 THEN 'untranslated'
        WHEN n_names > 1 THEN 'ambiguous'
        WHEN t.n > 1 THEN 'repeated'
    END AS problem,
    coalesce(p.n, 0) AS n_products,
    coalesce(t.n, 0) AS n_translations,
    coalesce(p.n * (t.n - 1), 0) AS n_extra_rows
FROM (
    SELECT product_category_name AS category, count(*) AS n FROM untranslated_products GROUP BY ALL
) AS p
FULL JOIN (
    SELECT
        product_category_name AS category,
        count(*) AS n,
        count(DISTINCT nullif(product_category_name_english, '')) AS n_names
    FROM raw_product_category_translation
    GROUP BY ALL
) AS t ON p.category IS NOT DISTINCT FROM t.category
WHERE problem IS NOT NULL
