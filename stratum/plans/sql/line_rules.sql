-- One reference query per line-level business rule, separated by lines of
-- the form "-- name: <query>".
-- name: line_price_calculation_check
SELECT order_key, line_number, extended_price, quantity, unit_price FROM s_lines
WHERE abs(CAST(extended_price AS DOUBLE) - CAST(quantity AS DOUBLE) * unit_price) > 0.01
-- name: ship_date_logic_check
SELECT order_key, line_number, order_date, ship_date FROM s_lines WHERE ship_date < order_date
-- name: receipt_date_logic_check
SELECT order_key, line_number, ship_date, receipt_date FROM s_lines WHERE receipt_date < ship_date
-- name: commit_date_logic_check
SELECT order_key, line_number, order_date, commit_date FROM s_lines WHERE commit_date < order_date
-- name: discount_rate_range_check
SELECT order_key, line_number, discount_rate FROM s_lines WHERE discount_rate < 0 OR discount_rate > 1
-- name: tax_rate_range_check
SELECT order_key, line_number, tax_rate FROM s_lines WHERE tax_rate < 0 OR tax_rate > 0.5
-- name: quantity_reasonableness_check
SELECT order_key, line_number, quantity FROM s_lines WHERE quantity <= 0 OR quantity > 100
-- name: revenue_consistency_check
SELECT order_key, line_number, extended_price, discount_rate, tax_rate, discounted_price, final_price
FROM s_lines
WHERE abs(discounted_price - extended_price * (1 - discount_rate)) > 0.01
   OR abs(final_price - discounted_price * (1 + tax_rate)) > 0.01
-- name: orphaned_lines_check
SELECT l.order_key, l.line_number, l.part_key, l.supplier_key, l.quantity, l.extended_price
FROM s_lines l WHERE NOT EXISTS (SELECT 1 FROM s_orders o WHERE o.order_key = l.order_key)
-- name: order_total_reconciliation_check
SELECT o.order_key, o.total_price AS order_total, c.calculated_total,
       abs(o.total_price - c.calculated_total) AS difference
FROM s_orders o JOIN (SELECT order_key, sum(final_price) AS calculated_total FROM s_lines GROUP BY 1) c
  ON o.order_key = c.order_key
WHERE abs(o.total_price - c.calculated_total) > 1.00
-- name: order_date_range_check
SELECT order_key, order_date FROM s_orders
WHERE order_date < DATE '1992-01-01' OR order_date > DATE '1998-12-31'
-- name: customer_nation_consistency_check
SELECT customer_key, count(DISTINCT nation_name) AS nation_count FROM s_customer
GROUP BY customer_key HAVING count(DISTINCT nation_name) > 1
