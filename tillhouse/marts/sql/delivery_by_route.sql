SELECT
    seller_state,
    customer_state,
    count(*) AS n_orders,
    avg(delivery_days) AS mean_days,
    quantile_cont(delivery_days, 0.5) AS median_days,
    quantile_cont(delivery_days, 0.9) AS p90_days,
    count(*) FILTER (NOT is_on_time) AS late_orders
FROM (
    SELECT DISTINCT order_id, seller_state, customer_state, delivery_days, is_on_time
    FROM exact_sales
    JOIN dim_order USING (order_id)
    LEFT JOIN dim_seller USING (seller_id)
    WHERE is_delivered AND delivery_days IS NOT NULL
)
GROUP BY seller_state, customer_state
