SELECT
    table_name,
    (SELECT passed FROM quality_gate WHERE layer = 'clean') AS written,
    n_raw,
    totals.n_rows,
    n_null_cells,
    count(*) FILTER (level = 'warn') AS n_warnings,
    count(*) FILTER (level = 'error') AS n_errors
FROM clean_totals AS totals
JOIN (
    SELECT replace(table_name, 'raw.', 'clean.') AS table_name, count(DISTINCT source_row) AS n_raw
    FROM raw_cells
    GROUP BY ALL
) USING (table_name)
LEFT JOIN validate_clean USING (table_name)
GROUP BY table_name, n_raw, totals.n_rows, n_null_cells
