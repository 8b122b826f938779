SELECT
    date_id,
    count(DISTINCT order_id) AS n_orders,
    coalesce(sum(exact_price), 0)::DOUBLE AS gmv,
    coalesce(sum(sum(exact_price)) OVER (ORDER BY date_id ROWS 6 PRECEDING), 0)::DOUBLE AS gmv_7d,
    (sum(sum(exact_price)) OVER (ORDER BY date_id))::DOUBLE AS gmv_to_date
FROM (
    SELECT unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY))::DATE AS date_id
    FROM exact_sales
)
LEFT JOIN exact_sales USING (date_id)
GROUP BY date_id
