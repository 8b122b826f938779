SELECT
    table_name,
    kept_source_row,
    n_rows,
    len(versions) AS n_versions,
    array_to_string(list_sort([
        name FOR name IN map_keys(versions[1])
        IF list_bool_or([other[name] IS DISTINCT FROM versions[1][name] FOR other IN versions])
    ]), ',') AS differing_columns
FROM (
    SELECT
        table_name,
        min(source_row) AS kept_source_row,
        count(*) AS n_rows,
        list(DISTINCT cells) AS versions
    FROM keyed_raw_rows
    WHERE lacking IS NULL
    GROUP BY table_name, row_key
)
WHERE len(versions) > 1
