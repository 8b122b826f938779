SELECT
    source_row,
    column_name,
    raw_value,
    order_key IN (
        SELECT if(order_id NOT IN missing, order_id, '') FROM raw_order_items, missing_cells
    ) AS blocking
FROM (
    SELECT
        source_row,
        missing,
        if(order_id NOT IN missing, order_id, '') AS order_key,
        unnest(['order_delivered_customer_date', 'order_estimated_delivery_date']) AS column_name,
        unnest([order_delivered_customer_date, order_estimated_delivery_date]) AS raw_value,
        unnest([time_order_delivered_customer_date, time_order_estimated_delivery_date]) AS moment
    FROM parsed_orders, missing_cells
)
WHERE raw_value NOT IN missing AND moment IS NULL
