SELECT
    table_name,
    'row_count' AS check_name,
    '*' AS column_name,
    'none' AS bound,
    'error' AS level,
    n_rows,
    'the table has 0 rows' AS detail
FROM profile_clean_nulls
WHERE n_rows = 0
GROUP BY table_name, n_rows
UNION ALL
SELECT table_name, 'range', column_name, bound, 'warn', count(*),
    format('{} is {} in {} rows', column_name, wording, count(*))
FROM (
    SELECT 'clean.order_items' AS table_name, 'price' AS column_name, 'min' AS bound,
        'below 0' AS wording
    FROM clean_order_items WHERE price < 0
    UNION ALL
    SELECT 'clean.order_items', 'freight_value', 'min', 'below 0'
    FROM clean_order_items WHERE freight_value < 0
    UNION ALL
    SELECT 'clean.order_payments', 'payment_value', 'min', 'below 0'
    FROM clean_order_payments WHERE payment_value < 0
    UNION ALL
    SELECT 'clean.order_payments', 'payment_installments', 'min', 'below 1'
    FROM clean_order_payments WHERE payment_installments < 1
    UNION ALL
    SELECT 'clean.order_reviews', 'review_score', 'min', 'below 1'
    FROM clean_order_reviews WHERE review_score < 1
    UNION ALL
    SELECT 'clean.order_reviews', 'review_score', 'max', 'above 5'
    FROM clean_order_reviews WHERE review_score > 5
)
GROUP BY table_name, column_name, bound, wording
UNION ALL
SELECT table_name, 'referential_integrity', 'order_id', 'none', 'error', count(*),
    format('order_id has no match in {} rows', count(*))
FROM (
    SELECT 'clean.order_items' AS table_name, order_id FROM clean_order_items
    UNION ALL
    SELECT 'clean.order_payments', order_id FROM clean_order_payments
)
ANTI JOIN clean_orders USING (order_id)
GROUP BY table_name
