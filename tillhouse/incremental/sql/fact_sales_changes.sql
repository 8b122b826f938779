SELECT
    latest.*,
    CASE
        WHEN original.order_id IS NULL THEN 'insert'
        WHEN original IS DISTINCT FROM latest THEN 'update'
        ELSE 'unchanged'
    END AS change
FROM current_fact_sales AS latest
LEFT JOIN fact_sales AS original
    ON original.order_id = latest.order_id
    AND original.order_item_id IS NOT DISTINCT FROM latest.order_item_id
UNION ALL
SELECT original.*, 'delete'
FROM fact_sales AS original
ANTI JOIN current_fact_sales AS latest
    ON original.order_id = latest.order_id
    AND original.order_item_id IS NOT DISTINCT FROM latest.order_item_id
