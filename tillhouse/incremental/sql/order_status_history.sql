WITH versions AS (
    SELECT order_id, order_status, NULL AS updated_at FROM clean_orders
    UNION ALL
    SELECT order_id, order_status, updated_at
    FROM valid_order_updates
    QUALIFY source_row = max(source_row) OVER (PARTITION BY order_id, updated_at)
),
starts AS (
    SELECT *
    FROM versions
    WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER in_time
)
SELECT
    order_id,
    (row_number() OVER in_time)::INT AS period_no,
    order_status,
    updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST)
