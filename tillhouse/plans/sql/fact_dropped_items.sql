SELECT
    i.order_id,
    i.order_item_id,
    i.price,
    CASE
        WHEN o.order_id IS NULL THEN 'unknown_order'
        WHEN o.order_purchase_timestamp IS NULL THEN 'no_purchase_time'
        WHEN paid.order_id IS NULL THEN 'no_payment'
        WHEN t.price_total <= 0 THEN 'price_total_not_positive'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        ELSE 'unknown_customer'
    END AS reason
FROM clean_order_items AS i
JOIN order_item_totals AS t ON i.order_id = t.order_id
LEFT JOIN clean_orders AS o ON i.order_id = o.order_id
LEFT JOIN order_payment_summary AS paid ON i.order_id = paid.order_id
LEFT JOIN untranslated_products AS p ON i.product_id = p.product_id
ANTI JOIN fact_sales AS f
    ON i.order_id = f.order_id AND i.order_item_id IS NOT DISTINCT FROM f.order_item_id
