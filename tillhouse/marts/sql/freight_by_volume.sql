SELECT
    if(product_volume_cm3 > 0, floor(product_volume_cm3 / 1000), NULL)::BIGINT AS volume_litres,
    count(*) AS n_items,
    sum(exact_freight)::DOUBLE AS total_freight,
    sum(exact_price)::DOUBLE AS gmv,
    avg(freight_value) AS avg_freight,
    avg(product_weight_g) AS avg_weight_g,
    total_freight / nullif(gmv, 0) AS freight_ratio
FROM exact_sales
JOIN (SELECT DISTINCT product_id, product_volume_cm3 FROM dim_product) USING (product_id)
GROUP BY volume_litres
