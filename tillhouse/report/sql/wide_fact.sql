WITH items AS (
    SELECT
        if(COLUMNS('^(?:order_id|product_id|seller_id|shipping_limit_date)$') IN missing, NULL,
            COLUMNS('^(?:order_id|product_id|seller_id|shipping_limit_date)$')) AS "\0",
        if(number_order_item_id % 1 = 0, number_order_item_id, NULL)::BIGINT AS order_item_id,
        number_price AS price,
        number_freight_value AS freight_value
    FROM parsed_order_items, missing_cells
),
placed AS (
    SELECT
        if(COLUMNS('^(?:order|customer)_') IN missing, NULL, COLUMNS('^(?:order|customer)_'))
            AS "\0",
        time_order_delivered_customer_date AS delivered,
        time_order_estimated_delivery_date AS estimated
    FROM parsed_orders, missing_cells
),
goods AS (
    SELECT
        if(product_id IN missing, NULL, product_id) AS product_id,
        if(product_category_name IN missing, NULL, product_category_name) AS category,
        COLUMNS('^number_(.*)') AS "\1"
    FROM parsed_products, missing_cells
),
names AS (
    SELECT if(COLUMNS('^product_') IN missing, NULL, COLUMNS('^product_')) AS "\0"
    FROM raw_product_category_translation, missing_cells
),
paid AS (
    SELECT
        order_id,
        sum(if(number_payment_value IS NULL, '0', trim(payment_value))::DECIMAL(38, 18))
            ::VARCHAR::DOUBLE AS payment_value
    FROM parsed_order_payments, missing_cells
    WHERE order_id NOT IN missing
    GROUP BY order_id
)
SELECT
    i.order_id,
    order_item_id,
    i.product_id,
    seller_id,
    shipping_limit_date,
    price,
    freight_value,
    customer_id,
    order_status,
    order_purchase_timestamp,
    order_approved_at,
    order_delivered_carrier_date,
    delivered AS order_delivered_customer_date,
    estimated AS order_estimated_delivery_date,
    category AS product_category_name,
    product_name_length,
    product_description_length,
    product_photos_qty,
    product_weight_g,
    product_length_cm,
    product_height_cm,
    product_width_cm,
    product_category_name_english,
    payment_value,
    coalesce(order_status = 'delivered', false) AS is_delivered,
    coalesce(order_status IN ('canceled', 'unavailable'), false) AS is_canceled,
    coalesce(delivered <= estimated, false) AS is_on_time
FROM items AS i
JOIN placed AS o ON i.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN (
    SELECT * FROM goods LEFT JOIN names ON category IS NOT DISTINCT FROM product_category_name
) AS p ON i.product_id IS NOT DISTINCT FROM p.product_id
LEFT JOIN paid ON i.order_id = paid.order_id
