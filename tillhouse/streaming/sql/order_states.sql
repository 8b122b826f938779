SELECT
    *,
    coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
        AND last_update < max(last_update) OVER () - INTERVAL 168 HOUR AS is_stalled
FROM (
    SELECT
        order_id,
        last(order_status ORDER BY updated_at, source_row) AS order_status,
        min(updated_at) AS first_update,
        max(updated_at) AS last_update,
        count(DISTINCT updated_at) AS n_versions
    FROM valid_order_updates
    GROUP BY order_id
)
