SELECT
    table_name,
    passed AS written,
    if(passed, n_rows, NULL) AS n_rows,
    if(passed, n_null_cells, NULL) AS n_null_cells,
    if(passed, n_chars, NULL) AS n_chars
FROM warehouse_totals
JOIN quality_gate ON layer = 'dwh'
