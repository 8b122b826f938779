SELECT
    table_name,
    source_row,
    'missing' AS reason,
    lacking AS column_name,
    NULL::BIGINT AS kept_source_row
FROM keyed_raw_rows
WHERE lacking IS NOT NULL
UNION ALL
SELECT
    table_name,
    source_row,
    'duplicate',
    NULL,
    min(source_row) OVER (PARTITION BY table_name, row_key) AS kept
FROM keyed_raw_rows
WHERE lacking IS NULL
QUALIFY source_row <> kept
