SELECT
    'clean.orders' AS table_name,
    count(*) AS n_rows,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS n_null_cells
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_orders)
UNION ALL
SELECT
    'clean.order_items',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_order_items)
UNION ALL
SELECT
    'clean.order_payments',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_order_payments)
UNION ALL
SELECT
    'clean.order_reviews',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_order_reviews)
UNION ALL
SELECT
    'clean.customers',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_customers)
UNION ALL
SELECT
    'clean.sellers',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_sellers)
UNION ALL
SELECT
    'clean.products',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_products)
