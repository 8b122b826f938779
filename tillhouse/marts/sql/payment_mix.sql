SELECT
    month,
    payment_type,
    payment_installments,
    count(DISTINCT order_id) AS n_orders,
    sum(exact_payment)::DOUBLE AS revenue,
    n_orders / sum(n_orders) OVER (PARTITION BY month) AS order_share
FROM exact_sales
GROUP BY month, payment_type, payment_installments
