SELECT
    round_even(merchandise * 100, 0) / 100 AS gmv,
    round_even(payments * 100, 0) / 100 AS revenue,
    n_orders AS total_orders,
    round_even(freight * 100, 0) / 100 AS total_freight,
    round_even(n_canceled / nullif(n_orders, 0) * 100 * 100, 0) / 100 AS cancellation_rate,
    round_even(n_on_time / nullif(n_delivered, 0) * 100 * 100, 0) / 100 AS on_time_delivery,
    round_even(payments / nullif(n_orders, 0) * 100, 0) / 100 AS aov
FROM (
    SELECT
        coalesce(sum(price::DECIMAL(24, 6)), 0)::DOUBLE AS merchandise,
        coalesce(sum(payment_value::DECIMAL(24, 6)), 0)::DOUBLE AS payments,
        coalesce(sum(freight_value::DECIMAL(24, 6)), 0)::DOUBLE AS freight,
        count(DISTINCT order_id) AS n_orders,
        count(DISTINCT order_id) FILTER (is_canceled) AS n_canceled,
        count(DISTINCT order_id) FILTER (is_delivered) AS n_delivered,
        count(DISTINCT order_id) FILTER (is_on_time) AS n_on_time
    FROM wide_fact
)
