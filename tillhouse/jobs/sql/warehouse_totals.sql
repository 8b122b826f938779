SELECT
    'dwh.dim_date' AS table_name,
    count(*) AS n_rows,
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT AS n_null_cells,
    count(DISTINCT date_id) AS n_keys,
    coalesce(sum(length(concat(month_name, day_name))), 0)::BIGINT AS n_chars
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
UNION ALL
SELECT
    'dwh.dim_customer',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT,
    count(DISTINCT customer_id),
    coalesce(sum(length(concat(
        customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix
    ))), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer)
UNION ALL
SELECT
    'dwh.dim_product',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT,
    count(DISTINCT product_id),
    coalesce(sum(length(concat(
        product_id, product_category_name, product_category_name_english
    ))), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product)
UNION ALL
SELECT
    'dwh.dim_seller',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT,
    count(DISTINCT seller_id),
    coalesce(sum(length(concat(
        seller_id, seller_city, seller_state, seller_zip_code_prefix
    ))), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_seller)
UNION ALL
SELECT
    'dwh.dim_order',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT,
    count(DISTINCT order_id),
    coalesce(sum(length(concat(order_id, order_status))), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_order)
UNION ALL
SELECT
    'dwh.fact_sales',
    count(*),
    coalesce(sum(len([*COLUMNS(*)]) - list_count([*COLUMNS(*)])), 0)::BIGINT,
    count(DISTINCT order_id),
    coalesce(sum(length(concat(
        order_id, customer_id, product_id, seller_id, payment_type
    ))), 0)::BIGINT
FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales)
