-- Every raw payment row, with its cells also read as numbers or times.
SELECT
    *,
    CASE WHEN regexp_full_match(COLUMNS('^payment_(?:sequential|installments|value)$'),
            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(COLUMNS('^payment_(?:sequential|installments|value)$')) AS DOUBLE)
    END AS "number_\0"
FROM raw_order_payments
