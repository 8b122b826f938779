WITH live AS (
    SELECT
        order_purchase_timestamp::DATE AS placed,
        order_delivered_customer_date::DATE AS delivered,
        order_estimated_delivery_date::DATE AS estimated
    FROM clean_orders
    WHERE placed IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
)
SELECT
    date_id,
    count(*) FILTER (placed = date_id) AS n_placed,
    count(*) FILTER (coalesce(delivered > date_id, true)) AS n_open,
    count(*) FILTER (coalesce(delivered > date_id, true) AND estimated < date_id) AS n_overdue
FROM (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS date_id
    FROM live
)
JOIN live ON placed <= date_id
GROUP BY date_id
