-- The clean items, each with the position of the raw row it came from.
SELECT *
FROM (
    SELECT
        order_id,
        if(number_order_item_id % 1 = 0, number_order_item_id, NULL)::BIGINT AS order_item_id,
        product_id,
        seller_id,
        time_shipping_limit_date AS shipping_limit_date,
        round_even(number_price * 100, 0) / 100 AS price,
        round_even(number_freight_value * 100, 0) / 100 AS freight_value,
        source_row
    FROM parsed_order_items AS raw
    WHERE order_id <> '' AND raw.order_item_id IS NOT NULL
        AND raw.price <> '' AND raw.freight_value <> ''
)
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY source_row) = 1
