-- Reference queries over the raw sources, separated by "-- name: <query>".
-- name: unique_value_check
SELECT o_orderkey AS key_value, count(*) AS occurrences FROM src_orders
WHERE o_orderkey IS NOT NULL GROUP BY 1 HAVING count(*) > 1
-- name: not_null_check
SELECT * FROM src_orders WHERE o_custkey IS NULL
-- name: accepted_values_check
SELECT r_name AS value, count(*) AS row_count FROM src_region
WHERE r_name IS NOT NULL AND r_name NOT IN ('AFRICA', 'AMERICA', 'ASIA', 'EUROPE', 'MIDDLE EAST') GROUP BY 1
-- name: relationship_check
SELECT l_orderkey AS child_key FROM src_lineitem
WHERE l_orderkey IS NOT NULL AND l_orderkey NOT IN (SELECT o_orderkey FROM src_orders WHERE o_orderkey IS NOT NULL)
-- name: accepted_range_check
SELECT * FROM src_lineitem WHERE l_quantity <= 0
-- name: phone_format_check
SELECT 'customer' AS party, c_custkey AS party_key, c_phone AS phone FROM src_customer
WHERE c_phone IS NULL OR NOT regexp_full_match(trim(c_phone), '[0-9]{2}-[0-9]{3}-[0-9]{3}-[0-9]{4}')
UNION ALL
SELECT 'supplier', s_suppkey, s_phone FROM src_supplier
WHERE s_phone IS NULL OR NOT regexp_full_match(trim(s_phone), '[0-9]{2}-[0-9]{3}-[0-9]{3}-[0-9]{4}')
-- name: future_date_check
SELECT 'src_orders' AS table_name, o_orderkey AS order_key, CAST(NULL AS INTEGER) AS line_number,
       'o_orderdate' AS column_name, o_orderdate AS date_value FROM src_orders WHERE o_orderdate > DATE '1998-12-31'
UNION ALL SELECT 'src_lineitem', l_orderkey, l_linenumber, 'l_shipdate', l_shipdate FROM src_lineitem
  WHERE l_shipdate > DATE '1998-12-31'
UNION ALL SELECT 'src_lineitem', l_orderkey, l_linenumber, 'l_commitdate', l_commitdate FROM src_lineitem
  WHERE l_commitdate > DATE '1998-12-31'
UNION ALL SELECT 'src_lineitem', l_orderkey, l_linenumber, 'l_receiptdate', l_receiptdate FROM src_lineitem
  WHERE l_receiptdate > DATE '1998-12-31'
-- name: silver_lineitem_rejects
SELECT *, CASE WHEN l_orderkey IS NULL THEN 'missing_order_key'
               WHEN l_quantity IS NULL OR l_quantity <= 0 THEN 'invalid_quantity'
               WHEN l_extendedprice IS NULL OR l_extendedprice <= 0 THEN 'invalid_price'
               WHEN l_shipdate IS NULL OR l_receiptdate IS NULL THEN 'missing_date'
               ELSE 'invalid_ship_sequence' END AS reject_reason
FROM src_lineitem
WHERE NOT coalesce(l_orderkey IS NOT NULL AND l_quantity > 0 AND l_extendedprice > 0
                   AND l_shipdate <= l_receiptdate, false)
-- name: streaming_ship_month_revenue
SELECT CAST(date_trunc('month', l_shipdate) AS DATE) AS ship_month, count(*) AS line_items,
       CAST(sum(l_quantity) AS DOUBLE) AS total_quantity, CAST(sum(l_extendedprice) AS DOUBLE) AS gross_revenue,
       CAST(sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS DOUBLE) AS net_revenue,
       count(*) FILTER (WHERE upper(trim(l_returnflag)) = 'R') AS returned_lines
FROM src_lineitem
WHERE l_orderkey IS NOT NULL AND l_quantity > 0 AND l_extendedprice > 0 AND l_shipdate <= l_receiptdate
GROUP BY 1 ORDER BY 1
-- name: lineitem_change_compaction
SELECT l_orderkey, l_linenumber, arg_max(upper(trim(change_op)), (batch_id, loaded_at)) AS op,
       max(batch_id) AS batch_id, arg_max(loaded_at, (batch_id, loaded_at)) AS loaded_at, count(*) AS changes
FROM (SELECT DISTINCT * FROM lineitem_delta) d
GROUP BY 1, 2
