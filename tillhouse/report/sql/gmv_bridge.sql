SELECT
    step,
    description,
    n_rows,
    total::DOUBLE AS gmv,
    n_rows - lag(n_rows) OVER (ORDER BY step) AS rows_change,
    (total - lag(total) OVER (ORDER BY step))::DOUBLE AS gmv_change
FROM (
    SELECT
        step,
        description,
        count(counted.step) AS n_rows,
        coalesce(sum(price::DECIMAL(24, 6)), 0) AS total
    FROM (
        VALUES
            (1, 'rows of the sales report'),
            (2, 'without repeats from joined rows'),
            (3, 'with items of unknown orders'),
            (4, 'without incomplete items'),
            (5, 'without repeated items, in whole cents'),
            (6, 'without items that the fact drops')
    ) AS steps (step, description)
    LEFT JOIN (
        SELECT 1 AS step, price FROM wide_fact
        UNION ALL
        SELECT 2, number_price
        FROM parsed_order_items, missing_cells
        WHERE if(order_id NOT IN missing, order_id, '') IN (
            SELECT if(order_id NOT IN missing, order_id, '') FROM raw_orders, missing_cells
        )
        UNION ALL
        SELECT 3, number_price FROM parsed_order_items
        UNION ALL
        SELECT 4, number_price
        FROM parsed_order_items
        WHERE order_id <> '' AND order_item_id IS NOT NULL AND price <> '' AND freight_value <> ''
        UNION ALL
        SELECT 5, price FROM clean_order_items
        UNION ALL
        SELECT 6, item_price FROM fact_sales
    ) AS counted USING (step)
    GROUP BY step, description
)
