SELECT
    date_id,
    year(date_id)::INT AS year,
    quarter(date_id)::INT AS quarter,
    month(date_id)::INT AS month,
    monthname(date_id) AS month_name,
    weekofyear(date_id)::INT AS week,
    (isodow(date_id) - 1)::INT AS day_of_week,
    dayname(date_id) AS day_name,
    isodow(date_id) > 5 AS is_weekend
FROM (SELECT DISTINCT order_purchase_timestamp::DATE AS date_id FROM clean_orders)
WHERE date_id IS NOT NULL
ORDER BY date_id
