, joined AS (
    SELECT c.customer_key, c.customer_name, c.nation_name, c.region_name, c.market_segment, c.customer_tier,
           o.order_key, o.total_price, l.delivery_performance
    FROM s_customer c
    LEFT JOIN s_orders o ON c.customer_key = o.customer_key
    LEFT JOIN s_lines l ON o.order_key = l.order_key
), per_customer AS (
    SELECT customer_key, customer_name, nation_name, region_name, market_segment, customer_tier,
           sum(total_price) AS total_order_value,
           count(DISTINCT order_key) AS total_orders,
           CAST(sum(total_price) AS DOUBLE) / nullif(count(total_price), 0) AS avg_order_value,
           CAST(count(*) FILTER (WHERE delivery_performance = 'ON_TIME') AS DOUBLE) / count(*) AS on_time_delivery_rate
    FROM joined
    GROUP BY customer_key, customer_name, nation_name, region_name, market_segment, customer_tier
)
SELECT customer_name, nation_name, region_name, market_segment, customer_tier,
       CAST(total_order_value AS DOUBLE) AS total_order_value, total_orders, avg_order_value, on_time_delivery_rate
FROM per_customer
WHERE total_order_value > 100000
ORDER BY total_order_value DESC, customer_key
LIMIT 20
