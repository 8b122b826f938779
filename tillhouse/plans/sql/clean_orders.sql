SELECT
    order_id,
    customer_id,
    order_status,
    time_order_purchase_timestamp AS order_purchase_timestamp,
    time_order_approved_at AS order_approved_at,
    time_order_delivered_carrier_date AS order_delivered_carrier_date,
    time_order_delivered_customer_date AS order_delivered_customer_date,
    time_order_estimated_delivery_date AS order_estimated_delivery_date
FROM parsed_orders
WHERE order_id <> '' AND customer_id <> ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_row) = 1
