SELECT
    table_name,
    column_name,
    n_rows,
    n_rows - n_filled AS n_null,
    if(n_rows = 0, 0, (n_rows - n_filled) / n_rows * 100) AS null_pct
FROM (
    SELECT
        'clean.orders' AS table_name,
        count(*) AS n_rows,
        unnest([
            'order_purchase_timestamp',
            'order_delivered_customer_date',
            'order_estimated_delivery_date'
        ]) AS column_name,
        unnest([
            count(order_purchase_timestamp),
            count(order_delivered_customer_date),
            count(order_estimated_delivery_date)
        ]) AS n_filled
    FROM clean_orders
    UNION ALL
    SELECT 'clean.order_items', count(*),
        unnest(['price', 'freight_value', 'product_id', 'seller_id']),
        unnest([count(price), count(freight_value), count(product_id), count(seller_id)])
    FROM clean_order_items
    UNION ALL
    SELECT 'clean.order_payments', count(*),
        unnest(['payment_value', 'payment_installments']),
        unnest([count(payment_value), count(payment_installments)])
    FROM clean_order_payments
    UNION ALL
    SELECT 'clean.order_reviews', count(*), 'review_score', count(review_score)
    FROM clean_order_reviews
    UNION ALL
    SELECT 'clean.products', count(*),
        unnest(['product_category_name', 'product_weight_g']),
        unnest([count(product_category_name), count(product_weight_g)])
    FROM clean_products
    UNION ALL
    SELECT 'clean.customers', count(*),
        unnest(['customer_city', 'customer_state']),
        unnest([count(customer_city), count(customer_state)])
    FROM clean_customers
    UNION ALL
    SELECT 'clean.sellers', count(*),
        unnest(['seller_city', 'seller_state']),
        unnest([count(seller_city), count(seller_state)])
    FROM clean_sellers
)
