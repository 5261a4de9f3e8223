SELECT p.manufacturer, p.brand, p.part_type, p.price_category,
       count(DISTINCT l.part_key) AS unique_parts,
       CAST(sum(l.quantity) AS DOUBLE) AS total_quantity_sold,
       CAST(sum(l.final_price) AS DOUBLE) AS total_revenue,
       sum(l.unit_price) / count(l.unit_price) AS avg_unit_price,
       CAST(sum(l.discount_rate) AS DOUBLE) / nullif(count(l.discount_rate), 0) AS avg_discount
FROM s_lines l JOIN s_part p ON l.part_key = p.part_key
WHERE l.order_year = 1996
GROUP BY 1, 2, 3, 4
HAVING sum(l.final_price) > 10000
ORDER BY total_revenue DESC
