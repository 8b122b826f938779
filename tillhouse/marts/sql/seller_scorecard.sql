SELECT
    f.seller_id,
    s.seller_state,
    count(*) AS n_items,
    sum(exact_price)::DOUBLE AS gmv,
    count(DISTINCT f.order_id) AS n_orders,
    count(DISTINCT f.order_id) FILTER (is_canceled) AS canceled_orders,
    count(DISTINCT f.order_id) FILTER (NOT is_on_time) AS late_orders,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_handover_items,
    any_value(score) AS avg_review_score
FROM exact_sales AS f
JOIN clean_orders AS o ON f.order_id = o.order_id
JOIN clean_order_items AS i
    ON f.order_id = i.order_id AND f.order_item_id IS NOT DISTINCT FROM i.order_item_id
LEFT JOIN dim_seller AS s ON f.seller_id = s.seller_id
LEFT JOIN (
    SELECT seller_id, avg(review_score) AS score
    FROM (SELECT DISTINCT seller_id, order_id FROM fact_sales)
    JOIN clean_order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY seller_id
) AS r ON f.seller_id IS NOT DISTINCT FROM r.seller_id
GROUP BY f.seller_id, s.seller_state
