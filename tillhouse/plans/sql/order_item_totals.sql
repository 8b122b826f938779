SELECT
    order_id,
    coalesce(sum(price::DECIMAL(18, 2)), 0) AS price_total,
    coalesce(sum(freight_value::DECIMAL(18, 2)), 0) AS freight_total,
    count(order_item_id) AS order_item_count
FROM clean_order_items
GROUP BY order_id
