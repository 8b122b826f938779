-- The sales fact with every order in its latest version.
SELECT
    order_id,
    order_item_id,
    order_purchase_timestamp::DATE AS date_id,
    customer_id,
    product_id,
    seller_id,
    price AS item_price,
    freight_value,
    round_even(total_payment * (price / price_total::DOUBLE) * 100, 0) / 100
        AS payment_value_allocated,
    coalesce(order_status = 'delivered', false) AS is_delivered,
    coalesce(order_status IN ('canceled', 'unavailable'), false) AS is_canceled,
    order_delivered_customer_date <= order_estimated_delivery_date AS is_on_time,
    order_item_count,
    payment_type,
    payment_installments
FROM clean_order_items
JOIN current_orders USING (order_id)
JOIN order_item_totals USING (order_id)
JOIN order_payment_summary USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
    AND price_total > 0
    AND product_id IN (SELECT product_id FROM untranslated_products)
    AND customer_id IN (SELECT customer_id FROM clean_customers)
