, months AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS report_month,
           sum(final_price) AS net_revenue,
           count(DISTINCT order_key) AS total_orders,
           count(DISTINCT customer_key) AS active_customers,
           CAST(count(*) FILTER (WHERE delivery_performance = 'ON_TIME') AS DOUBLE) / count(*) AS on_time_delivery_rate,
           sum(CASE WHEN trade_type = 'DOMESTIC' THEN final_price ELSE 0 END) AS domestic_revenue,
           sum(CASE WHEN trade_type = 'INTERNATIONAL' THEN final_price ELSE 0 END) AS international_revenue
    FROM s_lines WHERE order_date IS NOT NULL
    GROUP BY 1
), lagged AS (
    SELECT *, lag(net_revenue) OVER (ORDER BY report_month) AS prev_rev,
           lag(total_orders) OVER (ORDER BY report_month) AS prev_orders
    FROM months
)
SELECT report_month, CAST(net_revenue AS DOUBLE) AS net_revenue, total_orders, active_customers,
       CASE WHEN prev_rev > 0 THEN CAST(net_revenue - prev_rev AS DOUBLE) / CAST(prev_rev AS DOUBLE) * 100 END
           AS revenue_growth_pct,
       CASE WHEN prev_orders > 0 THEN CAST(total_orders - prev_orders AS DOUBLE) / prev_orders * 100 END
           AS order_growth_pct,
       on_time_delivery_rate,
       CAST(domestic_revenue AS DOUBLE) / nullif(CAST(net_revenue AS DOUBLE), 0) AS domestic_revenue_pct,
       CAST(international_revenue AS DOUBLE) / nullif(CAST(net_revenue AS DOUBLE), 0) AS international_revenue_pct
FROM lagged ORDER BY report_month
