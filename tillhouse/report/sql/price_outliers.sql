SELECT
    any_value(q1) AS q1,
    any_value(q3) AS q3,
    count(*) FILTER (price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS n_outliers,
    round_even(n_outliers / nullif(count(*), 0) * 100 * 100, 0) / 100 AS outlier_pct,
    max(price) AS max_price,
    round_even(sum(price::DECIMAL(24, 6))::DOUBLE / count(price) * 100, 0) / 100 AS mean_price
FROM (
    SELECT price, quantile_cont(price, 0.25) OVER () AS q1, quantile_cont(price, 0.75) OVER () AS q3
    FROM wide_fact
)
