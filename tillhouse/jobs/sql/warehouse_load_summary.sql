SELECT
    table_name,
    (SELECT passed FROM quality_gate WHERE layer = 'dwh') AS written,
    totals.n_rows,
    n_keys,
    n_null_cells,
    count(*) FILTER (level = 'warn') AS n_warnings,
    count(*) FILTER (level = 'error') AS n_errors
FROM warehouse_totals AS totals
LEFT JOIN validate_warehouse USING (table_name)
GROUP BY table_name, totals.n_rows, n_keys, n_null_cells
