-- Every text cell of the eight exports. Joining each table to one empty row keeps the columns of a
-- table without records in the result, with a null source_row.
SELECT 'raw.orders' AS table_name, *
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_orders AS t ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
UNION ALL
SELECT 'raw.order_items', *
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_order_items AS t ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
UNION ALL
SELECT 'raw.order_payments', *
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_order_payments AS t ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
UNION ALL
SELECT 'raw.order_reviews', *
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_order_reviews AS t ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
UNION ALL
SELECT 'raw.customers', *
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_customers AS t ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
UNION ALL
SELECT 'raw.sellers', *
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_sellers AS t ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
UNION ALL
SELECT 'raw.products', *
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_products AS t ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
UNION ALL
SELECT 'raw.product_category_translation', *
FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN raw_product_category_translation AS t ON true)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_row))))
