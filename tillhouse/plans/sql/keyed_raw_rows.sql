-- Every raw row of the seven exports: its key, the first required cell it lacks, and the text of
-- its other columns.
SELECT
    'raw.orders' AS table_name,
    source_row,
    [order_id] AS row_key,
    CASE WHEN coalesce(order_id, '') = '' THEN 'order_id'
        WHEN coalesce(customer_id, '') = '' THEN 'customer_id' END AS lacking,
    MAP {
        'customer_id': customer_id,
        'order_status': order_status,
        'order_purchase_timestamp': order_purchase_timestamp,
        'order_approved_at': order_approved_at,
        'order_delivered_carrier_date': order_delivered_carrier_date,
        'order_delivered_customer_date': order_delivered_customer_date,
        'order_estimated_delivery_date': order_estimated_delivery_date
    } AS cells
FROM raw_orders
UNION ALL
SELECT
    'raw.order_items',
    source_row,
    [order_id, if(number_order_item_id % 1 = 0, number_order_item_id, NULL)::BIGINT::VARCHAR],
    CASE WHEN coalesce(order_id, '') = '' THEN 'order_id'
        WHEN order_item_id IS NULL THEN 'order_item_id'
        WHEN coalesce(price, '') = '' THEN 'price'
        WHEN coalesce(freight_value, '') = '' THEN 'freight_value' END,
    MAP {
        'product_id': product_id,
        'seller_id': seller_id,
        'shipping_limit_date': shipping_limit_date,
        'price': price,
        'freight_value': freight_value
    }
FROM parsed_order_items
UNION ALL
SELECT
    'raw.order_payments',
    source_row,
    [
        order_id,
        if(number_payment_sequential % 1 = 0, number_payment_sequential, NULL)::BIGINT::VARCHAR
    ],
    CASE WHEN coalesce(order_id, '') = '' THEN 'order_id'
        WHEN coalesce(payment_value, '') = '' THEN 'payment_value' END,
    MAP {
        'payment_type': payment_type,
        'payment_installments': payment_installments,
        'payment_value': payment_value
    }
FROM parsed_order_payments
UNION ALL
SELECT
    'raw.order_reviews',
    source_row,
    [review_id],
    CASE WHEN coalesce(review_id, '') = '' THEN 'review_id'
        WHEN coalesce(order_id, '') = '' THEN 'order_id' END,
    MAP {
        'order_id': order_id,
        'review_score': review_score,
        'review_comment_title': review_comment_title,
        'review_comment_message': review_comment_message,
        'review_creation_date': review_creation_date,
        'review_answer_timestamp': review_answer_timestamp
    }
FROM raw_order_reviews
UNION ALL
SELECT
    'raw.customers',
    source_row,
    [customer_id],
    CASE WHEN coalesce(customer_id, '') = '' THEN 'customer_id' END,
    MAP {
        'customer_unique_id': customer_unique_id,
        'customer_zip_code_prefix': customer_zip_code_prefix,
        'customer_city': customer_city,
        'customer_state': customer_state
    }
FROM raw_customers
UNION ALL
SELECT
    'raw.sellers',
    source_row,
    [seller_id],
    CASE WHEN coalesce(seller_id, '') = '' THEN 'seller_id' END,
    MAP {
        'seller_zip_code_prefix': seller_zip_code_prefix,
        'seller_city': seller_city,
        'seller_state': seller_state
    }
FROM raw_sellers
UNION ALL
SELECT
    'raw.products',
    source_row,
    [product_id],
    CASE WHEN coalesce(product_id, '') = '' THEN 'product_id' END,
    MAP {
        'product_category_name': product_category_name,
        'product_name_length': product_name_length,
        'product_description_length': product_description_length,
        'product_photos_qty': product_photos_qty,
        'product_weight_g': product_weight_g,
        'product_length_cm': product_length_cm,
        'product_height_cm': product_height_cm,
        'product_width_cm': product_width_cm
    }
FROM raw_products
