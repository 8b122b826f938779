SELECT
    layer,
    n_warnings,
    n_errors,
    n_errors = 0 AS passed,
    sum(n_errors) OVER (ORDER BY layer) = 0 AS may_write,
    n_errors || ' quality error(s) in layer ' || layer || ':' || chr(10) || errors AS message
FROM (
    SELECT
        layer,
        count(*) FILTER (level = 'warn') AS n_warnings,
        count(*) FILTER (level = 'error') AS n_errors,
        string_agg(line, chr(10) ORDER BY line) FILTER (level = 'error') AS errors
    FROM (VALUES ('clean'), ('dwh')) AS layers (layer)
    LEFT JOIN (
        SELECT
            split_part(table_name, '.', 1) AS layer,
            level,
            format('[{}] {}: {}', table_name, check_name, detail) AS line
        FROM (SELECT * FROM validate_clean UNION ALL SELECT * FROM validate_warehouse)
    ) USING (layer)
    GROUP BY layer
)
