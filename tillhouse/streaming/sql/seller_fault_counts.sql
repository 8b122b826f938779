SELECT
    seller_id,
    count(*) AS n_rows,
    count(*) FILTER (
        (order_id <> '' AND price <> '' AND freight_value <> '') IS NOT TRUE
        OR order_item_id IS NULL
    ) AS n_missing,
    count(*) FILTER (
        price <> '' AND number_price IS NULL OR freight_value <> '' AND number_freight_value IS NULL
    ) AS n_unreadable,
    count(*) FILTER (round_even(least(number_price, number_freight_value) * 100, 0) < 0)
        AS n_negative,
    count(*) FILTER (p.product_id IS NULL) AS n_unknown_product
FROM parsed_order_items AS i
LEFT JOIN untranslated_products AS p ON i.product_id = p.product_id
GROUP BY seller_id
