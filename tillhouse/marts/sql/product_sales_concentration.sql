SELECT
    product_id,
    total::DOUBLE AS gmv,
    row_number() OVER ranking AS position,
    (sum(total) OVER ranking)::DOUBLE AS cumulative_gmv,
    cumulative_gmv / nullif(sum(total) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT product_id, sum(exact_price) AS total FROM exact_sales GROUP BY product_id)
WINDOW ranking AS (ORDER BY total DESC, product_id)
