-- Every raw order update row, with its cells also read as numbers or times.
SELECT
    *,
    CASE WHEN regexp_full_match(COLUMNS('^order_.*_(?:timestamp|at|date)$'),
            ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
        THEN try_cast(trim(COLUMNS('^order_.*_(?:timestamp|at|date)$')) AS TIMESTAMP)
    END AS "time_\0"
FROM raw_order_updates
