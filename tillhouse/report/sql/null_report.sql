SELECT
    column_name,
    n_rows - n_filled AS n_null,
    round_even(n_null / nullif(n_rows, 0) * 100 * 100, 0) / 100 AS null_pct
FROM (
    SELECT
        count(*) AS n_rows,
        count(COLUMNS([
            'order_id', 'product_id', 'price', 'freight_value', 'payment_value', 'order_status',
            'order_purchase_timestamp', 'order_delivered_customer_date',
            'order_estimated_delivery_date', 'product_category_name_english'
        ]))
    FROM wide_fact
)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
