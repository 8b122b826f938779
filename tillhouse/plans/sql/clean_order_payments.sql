SELECT * EXCLUDE (source_row)
FROM (
    SELECT
        order_id,
        if(number_payment_sequential % 1 = 0, number_payment_sequential, NULL)::BIGINT
            AS payment_sequential,
        payment_type,
        if(number_payment_installments % 1 = 0, number_payment_installments, 1)::BIGINT
            AS payment_installments,
        round_even(number_payment_value * 100, 0) / 100 AS payment_value,
        source_row
    FROM parsed_order_payments AS raw
    WHERE order_id <> '' AND raw.payment_value <> ''
)
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY source_row) = 1
