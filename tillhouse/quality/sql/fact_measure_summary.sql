SELECT
    measure,
    count(*) AS n_values,
    min(amount) AS min_value,
    max(amount) AS max_value,
    sum(amount::DECIMAL(18, 2))::DOUBLE / count(*) AS mean_value
FROM (SELECT item_price, payment_value_allocated FROM fact_sales)
UNPIVOT (amount FOR measure IN (item_price, payment_value_allocated))
GROUP BY measure
