SELECT
    order_id,
    order_status,
    order_purchase_timestamp,
    order_delivered_customer_date,
    order_estimated_delivery_date,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
        / 86400000000)::BIGINT AS delivery_days,
    floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
        / 86400000000)::BIGINT AS delivery_delay_days,
    review_score
FROM clean_orders
LEFT JOIN clean_order_reviews USING (order_id)
