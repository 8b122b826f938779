-- The fact with its product's and customer's columns, and its amounts as decimals with 0 for null.
SELECT
    *,
    date_trunc('month', date_id)::DATE AS month,
    product_category_name AS category,
    coalesce(item_price, 0)::DECIMAL(18, 2) AS exact_price,
    coalesce(freight_value, 0)::DECIMAL(18, 2) AS exact_freight,
    coalesce(payment_value_allocated, 0)::DECIMAL(18, 2) AS exact_payment
FROM fact_sales
JOIN untranslated_products USING (product_id)
JOIN dim_customer USING (customer_id)
