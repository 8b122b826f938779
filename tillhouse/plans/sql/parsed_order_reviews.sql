-- Every raw review row, with its cells also read as numbers or times.
SELECT
    *,
    CASE WHEN regexp_full_match(COLUMNS('^review_score$'),
            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(COLUMNS('^review_score$')) AS DOUBLE)
    END AS "number_\0",
    CASE WHEN regexp_full_match(COLUMNS('^review_.*_(?:date|timestamp)$'),
            ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
        THEN try_cast(trim(COLUMNS('^review_.*_(?:date|timestamp)$')) AS TIMESTAMP)
    END AS "time_\0"
FROM raw_order_reviews
