WITH RECURSIVE passes (category, step, cents) AS (
    SELECT category, 0, list(round(item_price * 100))
    FROM exact_sales
    WHERE item_price IS NOT NULL
    GROUP BY category
    UNION ALL
    SELECT
        category,
        step + 1,
        [c FOR c IN cents IF c BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)] AS kept
    FROM (
        SELECT
            *,
            list_aggregate(cents, 'quantile_cont', 0.25) AS q1,
            list_aggregate(cents, 'quantile_cont', 0.75) AS q3
        FROM passes
    )
    WHERE len(kept) < len(cents)
)
SELECT
    category,
    step AS n_rounds,
    max(len(cents)) OVER (PARTITION BY category) - len(cents) AS n_removed,
    len(cents) AS n_kept,
    list_min(cents) / 100 AS min_price,
    list_max(cents) / 100 AS max_price,
    list_sum(cents) / 100 / len(cents) AS mean_price
FROM passes
QUALIFY step = max(step) OVER (PARTITION BY category)
