SELECT *, count(*) OVER () AS n_rows FROM raw_orders ORDER BY source_row LIMIT 5
