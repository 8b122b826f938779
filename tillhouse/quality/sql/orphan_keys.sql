SELECT table_name, column_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'clean.orders' AS table_name, 'customer_id' AS column_name, customer_id AS key_value
    FROM clean_orders ANTI JOIN clean_customers USING (customer_id)
    UNION ALL
    SELECT 'clean.order_items', 'order_id', order_id
    FROM clean_order_items ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'clean.order_items', 'product_id', product_id
    FROM clean_order_items ANTI JOIN untranslated_products USING (product_id)
    UNION ALL
    SELECT 'clean.order_items', 'seller_id', seller_id
    FROM clean_order_items ANTI JOIN clean_sellers USING (seller_id)
    UNION ALL
    SELECT 'clean.order_payments', 'order_id', order_id
    FROM clean_order_payments ANTI JOIN clean_orders USING (order_id)
    UNION ALL
    SELECT 'clean.order_reviews', 'order_id', order_id
    FROM clean_order_reviews ANTI JOIN clean_orders USING (order_id)
)
GROUP BY ALL
