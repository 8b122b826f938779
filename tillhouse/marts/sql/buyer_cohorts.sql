SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS n_buyers,
    cohort_size,
    n_buyers / cohort_size AS retention,
    sum(exact_payment)::DOUBLE AS revenue
FROM exact_sales
JOIN (
    SELECT
        customer_unique_id,
        min(month) AS cohort_month,
        count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM exact_sales
    WHERE customer_unique_id <> ''
    GROUP BY customer_unique_id
) USING (customer_unique_id)
GROUP BY cohort_month, months_since, cohort_size
