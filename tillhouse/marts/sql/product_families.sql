WITH RECURSIVE links AS (
    SELECT product_a AS origin, product_b AS product_id FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a FROM products_bought_together
),
reached (product_id, ancestor) AS (
    SELECT DISTINCT product_id, product_id FROM fact_sales
    UNION
    SELECT links.product_id, ancestor
    FROM reached
    JOIN links ON links.origin = reached.product_id AND ancestor < links.product_id
)
SELECT
    product_id,
    min(ancestor) AS family_id,
    count(*) OVER (PARTITION BY min(ancestor)) AS family_size
FROM reached
GROUP BY product_id
