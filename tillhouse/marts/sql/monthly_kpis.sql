WITH months AS (
    SELECT
        month,
        sum(exact_price) AS gmv,
        sum(exact_payment)::DOUBLE AS revenue,
        count(DISTINCT order_id) AS total_orders,
        sum(exact_freight)::DOUBLE AS total_freight,
        100 * count(DISTINCT order_id) FILTER (is_canceled) / total_orders AS cancellation_rate,
        100 * count(DISTINCT order_id) FILTER (is_on_time)
            / nullif(count(DISTINCT order_id) FILTER (is_delivered), 0) AS on_time_delivery,
        revenue / total_orders AS aov
    FROM exact_sales
    GROUP BY month
)
SELECT
    this.* REPLACE (this.gmv::DOUBLE AS gmv),
    100 * (this.gmv - earlier.gmv)::DOUBLE / nullif(earlier.gmv, 0)::DOUBLE AS gmv_growth_pct
FROM months AS this
LEFT JOIN months AS earlier ON earlier.month + INTERVAL 1 MONTH = this.month
