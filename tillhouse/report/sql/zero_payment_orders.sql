SELECT
    count(DISTINCT order_id) FILTER (payment_value = 0) AS n_zero_payment_orders,
    count(DISTINCT order_id) FILTER (payment_value IS NULL) AS n_unpaid_orders
FROM wide_fact
