SELECT * EXCLUDE (source_row) FROM first_order_items
