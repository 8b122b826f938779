-- Per order in its latest version, what a rebuilt star schema holds of it.
SELECT
    order_id,
    order_status,
    order_purchase_timestamp,
    coalesce(n_reviews, 1) AS n_dim_rows,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
        / 86400000000)::BIGINT AS delivery_delay_days,
    coalesce(sold.n_items, 0) AS n_items,
    coalesce(sold.revenue, 0)::DOUBLE AS revenue,
    date_id,
    is_canceled,
    is_on_time,
    order_purchase_timestamp IS NOT NULL AS day_listed,
    count(DISTINCT order_purchase_timestamp::DATE) OVER () AS n_days
FROM current_orders
LEFT JOIN (SELECT order_id, count(*) AS n_reviews FROM clean_order_reviews GROUP BY order_id)
    USING (order_id)
LEFT JOIN (
    SELECT
        order_id, date_id, is_canceled, is_on_time,
        count(*) AS n_items,
        sum(payment_value_allocated::DECIMAL(18, 2)) AS revenue
    FROM current_fact_sales
    GROUP BY ALL
) AS sold USING (order_id)
