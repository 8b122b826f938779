SELECT
    customer_unique_id,
    min(date_id) AS first_date,
    max(date_id) AS last_date,
    (SELECT max(date_id) FROM fact_sales) - max(date_id) AS recency_days,
    count(DISTINCT order_id) AS n_orders,
    sum(exact_payment)::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY sum(exact_payment)) - 1) // count(*) OVER ())::INT
        AS spend_quintile
FROM exact_sales
WHERE customer_unique_id <> ''
GROUP BY customer_unique_id
