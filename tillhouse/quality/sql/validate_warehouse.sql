SELECT 'dwh.fact_sales' AS table_name, *
FROM (
    SELECT
        'row_count' AS check_name,
        '*' AS column_name,
        'none' AS bound,
        'error' AS level,
        count(*) AS n_rows,
        'the table has 0 rows' AS detail
    FROM fact_sales
    HAVING count(*) = 0
    UNION ALL
    SELECT 'null_key', name, 'none', 'error', count(*) - count(cell) AS n_null,
        format('{} is null in {} rows ({:.1f}%)', name, n_null, round(n_null / count(*) * 100, 1))
    FROM (SELECT COLUMNS('_id$')::VARCHAR FROM fact_sales)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    GROUP BY name
    HAVING n_null > 0
    UNION ALL
    SELECT 'range', name, 'min', 'warn', count(*),
        format('{} is below 0 in {} rows', name, count(*))
    FROM (SELECT item_price, payment_value_allocated, freight_value FROM fact_sales)
    UNPIVOT (amount FOR name IN (COLUMNS(*)))
    WHERE amount < 0
    GROUP BY name
    UNION ALL
    SELECT 'referential_integrity', name, 'none', 'error', count(*),
        format('{} has no match in {} rows', name, count(*))
    FROM (
        SELECT 'customer_id' AS name FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
        UNION ALL
        SELECT 'product_id' FROM fact_sales ANTI JOIN untranslated_products USING (product_id)
        UNION ALL
        SELECT 'date_id' FROM fact_sales ANTI JOIN dim_date USING (date_id)
    )
    GROUP BY name
    UNION ALL
    SELECT 'retention', '*', 'none', 'warn', n_items - n_fact,
        format(
            '{} source rows were lost, leaving {:.1f}%', n_items - n_fact, round(retention_pct, 1)
        )
    FROM fact_retention
    WHERE period = 'all' AND is_low AND n_fact > 0
)
