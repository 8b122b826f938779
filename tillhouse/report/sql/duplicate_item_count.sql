SELECT count(*) AS n_rows, count(*) - count(DISTINCT (order_id, order_item_id)) AS n_duplicates
FROM wide_fact
