SELECT
    delivery_delay_days,
    count(DISTINCT order_id) AS n_orders,
    count(score) AS n_reviews,
    avg(score) AS avg_score,
    avg((score <= 2)::INT) AS low_share
FROM (SELECT *, if(review_score BETWEEN 1 AND 5, review_score, NULL) AS score FROM dim_order)
GROUP BY delivery_delay_days
