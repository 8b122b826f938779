SELECT
    product_category_name_english AS category_english,
    row_number() OVER (
        PARTITION BY product_category_name_english ORDER BY sum(exact_price) DESC, product_id
    )::INT AS position,
    product_id,
    count(*) AS n_items,
    sum(exact_price)::DOUBLE AS gmv
FROM exact_sales
JOIN (SELECT DISTINCT product_id, product_category_name_english FROM dim_product) USING (product_id)
GROUP BY product_category_name_english, product_id
QUALIFY position <= 10
