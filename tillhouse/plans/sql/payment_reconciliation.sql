SELECT
    order_id,
    due::DOUBLE AS billed,
    received::DOUBLE AS paid,
    coalesce(shared, 0)::DOUBLE AS allocated,
    (received - coalesce(shared, 0))::DOUBLE AS unallocated,
    CASE
        WHEN due IS NULL THEN 'no_items'
        WHEN received IS NULL THEN 'no_payment'
        WHEN received = due THEN 'matched'
        WHEN received > due THEN 'overpaid'
        ELSE 'underpaid'
    END AS outcome
FROM (SELECT order_id, price_total + freight_total AS due FROM order_item_totals)
FULL JOIN (
    SELECT order_id, total_payment::DECIMAL(18, 2) AS received FROM order_payment_summary
) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(payment_value_allocated::DECIMAL(18, 2)) AS shared
    FROM fact_sales
    GROUP BY order_id
) USING (order_id)
