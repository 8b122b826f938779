SELECT order_id, order_status, conflict
FROM (
    SELECT
        order_id,
        order_status,
        order_approved_at < order_purchase_timestamp AS approved_before_purchase,
        order_delivered_carrier_date < order_purchase_timestamp AS handed_over_before_purchase,
        order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
        order_delivered_customer_date < order_delivered_carrier_date AS delivered_before_handover,
        order_estimated_delivery_date < order_purchase_timestamp::DATE
            AS estimated_before_purchase_day,
        order_status = 'delivered' AND order_delivered_customer_date IS NULL
            AS delivered_without_time,
        (order_status = 'delivered') IS NOT TRUE AND order_delivered_customer_date IS NOT NULL
            AS time_without_delivered_status
    FROM clean_orders
)
UNPIVOT (holds FOR conflict IN (COLUMNS(* EXCLUDE (order_id, order_status))))
WHERE holds
