SELECT
    month,
    count(*) AS n_rows,
    count(DISTINCT order_id) AS n_orders,
    sum(exact_price)::DOUBLE AS gmv,
    sum(exact_payment)::DOUBLE AS revenue
FROM exact_sales
GROUP BY month
