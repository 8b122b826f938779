SELECT
    order_id,
    count(*) OVER same_order AS n_payments,
    coalesce(sum(payment_value::DECIMAL(18, 2)) OVER same_order, 0)::DOUBLE AS total_payment,
    payment_type,
    payment_installments
FROM clean_order_payments
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST, payment_sequential NULLS LAST
) = 1
