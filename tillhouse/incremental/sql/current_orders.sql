SELECT * EXCLUDE (source_row)
FROM (SELECT * FROM clean_orders UNION ALL BY NAME SELECT * FROM valid_order_updates)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, source_row DESC
) = 1
