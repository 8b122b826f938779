-- A cell is listed as (column, expected type, text, whether it was read).
SELECT
    table_name,
    source_row,
    cell[1] AS column_name,
    cell[2] AS expected,
    cell[3] AS raw_value
FROM (
    SELECT 'raw.orders' AS table_name, source_row, unnest([
        ('order_purchase_timestamp', 'time', order_purchase_timestamp,
            time_order_purchase_timestamp IS NOT NULL),
        ('order_approved_at', 'time', order_approved_at, time_order_approved_at IS NOT NULL),
        ('order_delivered_carrier_date', 'time', order_delivered_carrier_date,
            time_order_delivered_carrier_date IS NOT NULL),
        ('order_delivered_customer_date', 'time', order_delivered_customer_date,
            time_order_delivered_customer_date IS NOT NULL),
        ('order_estimated_delivery_date', 'time', order_estimated_delivery_date,
            time_order_estimated_delivery_date IS NOT NULL)
    ]) AS cell
    FROM parsed_orders
    UNION ALL
    SELECT 'raw.order_items', source_row, unnest([
        ('order_item_id', 'integer', order_item_id, number_order_item_id % 1 = 0),
        ('shipping_limit_date', 'time', shipping_limit_date, time_shipping_limit_date IS NOT NULL),
        ('price', 'number', price, number_price IS NOT NULL),
        ('freight_value', 'number', freight_value, number_freight_value IS NOT NULL)
    ])
    FROM parsed_order_items
    UNION ALL
    SELECT 'raw.order_payments', source_row, unnest([
        ('payment_sequential', 'integer', payment_sequential, number_payment_sequential % 1 = 0),
        ('payment_installments', 'integer', payment_installments,
            number_payment_installments % 1 = 0),
        ('payment_value', 'number', payment_value, number_payment_value IS NOT NULL)
    ])
    FROM parsed_order_payments
    UNION ALL
    SELECT 'raw.order_reviews', source_row, unnest([
        ('review_score', 'integer', review_score, number_review_score % 1 = 0),
        ('review_creation_date', 'time', review_creation_date,
            time_review_creation_date IS NOT NULL),
        ('review_answer_timestamp', 'time', review_answer_timestamp,
            time_review_answer_timestamp IS NOT NULL)
    ])
    FROM parsed_order_reviews
    UNION ALL
    SELECT 'raw.products', source_row, unnest([
        ('product_photos_qty', 'integer', product_photos_qty, number_product_photos_qty % 1 = 0),
        ('product_weight_g', 'number', product_weight_g, number_product_weight_g IS NOT NULL),
        ('product_length_cm', 'number', product_length_cm, number_product_length_cm IS NOT NULL),
        ('product_height_cm', 'number', product_height_cm, number_product_height_cm IS NOT NULL),
        ('product_width_cm', 'number', product_width_cm, number_product_width_cm IS NOT NULL)
    ])
    FROM parsed_products
)
WHERE cell[3] <> '' AND cell[4] IS NOT TRUE
