SELECT round_even(COLUMNS(*) * 100, 0) / 100
FROM (
    SELECT
        sum(price::DECIMAL(24, 6))::DOUBLE / count(price) AS mean_price,
        (quantile_disc(price, 0.5) - quantile_disc(-price, 0.5)) / 2 AS median_price,
        min(price) AS min_price,
        max(price) AS max_price,
        stddev_pop(price) AS stddev_price
    FROM wide_fact
)
