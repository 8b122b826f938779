-- Every raw item row, with its cells also read as numbers or times.
SELECT
    *,
    CASE WHEN regexp_full_match(COLUMNS('^(?:order_item_id|price|freight_value)$'),
            ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN try_cast(trim(COLUMNS('^(?:order_item_id|price|freight_value)$')) AS DOUBLE)
    END AS "number_\0",
    CASE WHEN regexp_full_match(COLUMNS('^shipping_limit_date$'),
            ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
        THEN try_cast(trim(COLUMNS('^shipping_limit_date$')) AS TIMESTAMP)
    END AS "time_\0"
FROM raw_order_items
