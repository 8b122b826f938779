SELECT
    (4 - bit_count(grouping(year, quarter, customer_state, category)))::INT AS depth,
    year,
    quarter,
    customer_state,
    category,
    count(*) AS n_items,
    count(DISTINCT order_id) AS n_orders,
    sum(exact_price)::DOUBLE AS gmv,
    sum(exact_payment)::DOUBLE AS revenue
FROM exact_sales
JOIN dim_date USING (date_id)
GROUP BY ROLLUP (year, quarter, customer_state, category)
HAVING count(*) > 0
