WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS n_baskets
    FROM fact_sales
    GROUP BY order_id, product_id
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS n_both,
    a.n_baskets AS n_a,
    b.n_baskets AS n_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (n_a * n_b) AS lift
FROM baskets AS a
JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, n_a, n_b
HAVING count(*) >= 2
