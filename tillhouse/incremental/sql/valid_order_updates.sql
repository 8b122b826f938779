SELECT order_id, customer_id, order_status, COLUMNS('^time_(.*)') AS "\1", updated_at, source_row
FROM parsed_order_updates
WHERE updated_at IS NOT NULL AND order_id <> '' AND customer_id <> ''
