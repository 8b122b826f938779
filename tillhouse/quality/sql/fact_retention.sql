SELECT
    coalesce(purchase_month, 'all') AS period,
    count(*) AS n_items,
    count(sold) AS n_fact,
    if(n_items = 0, 0, n_fact / n_items * 100) AS retention_pct,
    retention_pct < 80 AS is_low
FROM (
    SELECT
        coalesce(strftime(o.order_purchase_timestamp, '%Y-%m'), 'unknown') AS purchase_month,
        f.order_id AS sold
    FROM clean_order_items AS i
    LEFT JOIN clean_orders AS o ON i.order_id = o.order_id
    LEFT JOIN fact_sales AS f
        ON i.order_id = f.order_id AND i.order_item_id IS NOT DISTINCT FROM f.order_item_id
)
GROUP BY ROLLUP (purchase_month)
