SELECT
    order_purchase_timestamp::DATE AS date_id,
    count(*) AS n_orders,
    count(*) FILTER (order_status = 'delivered') AS n_delivered,
    count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS n_canceled,
    count(*) FILTER (order_delivered_customer_date <= order_estimated_delivery_date) AS n_on_time
FROM clean_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY date_id
