SELECT return_flag, line_status,
       CAST(sum(quantity) AS DOUBLE) AS sum_qty,
       CAST(sum(extended_price) AS DOUBLE) AS sum_base_price,
       CAST(sum(discounted_price) AS DOUBLE) AS sum_disc_price,
       CAST(sum(final_price) AS DOUBLE) AS sum_charge,
       CAST(sum(quantity) AS DOUBLE) / count(quantity) AS avg_qty,
       CAST(sum(extended_price) AS DOUBLE) / count(extended_price) AS avg_price,
       CAST(sum(discount_rate) AS DOUBLE) / nullif(count(discount_rate), 0) AS avg_disc,
       count(*) AS count_order
FROM s_lines
WHERE ship_date <= DATE '1998-09-02'
GROUP BY return_flag, line_status
ORDER BY return_flag, line_status
