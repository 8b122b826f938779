SELECT
    order_id,
    order_item_id,
    category,
    item_price,
    low / 100 AS q1,
    high / 100 AS q3,
    if(cents < low, 'low', 'high') AS side
FROM (
    SELECT
        *,
        round(item_price * 100) AS cents,
        quantile_cont(round(item_price * 100), 0.25) OVER (PARTITION BY category) AS low,
        quantile_cont(round(item_price * 100), 0.75) OVER (PARTITION BY category) AS high
    FROM exact_sales
)
WHERE cents NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
