SELECT
    table_name,
    column_name,
    CASE
        WHEN n_rows = 0 OR n_rows > n_null + n_numeric THEN 'text'
        WHEN n_digits = n_rows THEN 'integer'
        ELSE 'double'
    END AS inferred_type,
    n_null,
    n_numeric,
    n_rows - n_null - n_numeric AS n_other
FROM (
    SELECT
        table_name,
        column_name,
        count(source_row) AS n_rows,
        count(source_row) FILTER (cell IS NULL OR cell IN missing) AS n_null,
        count(*) FILTER (regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
            AS n_numeric,
        count(*) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *')) AS n_digits
    FROM raw_cells, missing_cells
    WHERE table_name NOT IN ('raw.order_reviews', 'raw.customers', 'raw.sellers')
    GROUP BY table_name, column_name
)
