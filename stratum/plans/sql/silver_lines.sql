-- Silver lines as DuckDB SQL: cleaned lookups and the filtered line fact with
-- the columns the reports and checks read. Used as the leading CTEs of the
-- other reference queries in this folder.
WITH s_region AS (
    SELECT r_regionkey AS region_key, upper(trim(r_name)) AS region_name
    FROM src_region WHERE r_regionkey IS NOT NULL
),
s_nation AS (
    SELECT n.n_nationkey AS nation_key, upper(trim(n.n_name)) AS nation_name, r.region_name
    FROM src_nation n LEFT JOIN s_region r ON n.n_regionkey = r.region_key
    WHERE n.n_nationkey IS NOT NULL
),
s_customer AS (
    SELECT c.c_custkey AS customer_key, trim(c.c_name) AS customer_name, n.nation_name, n.region_name,
           upper(trim(c.c_mktsegment)) AS market_segment, c.c_acctbal AS account_balance,
           CASE WHEN c.c_acctbal >= 5000 THEN 'HIGH_VALUE' WHEN c.c_acctbal >= 1000 THEN 'MEDIUM_VALUE'
                WHEN c.c_acctbal >= 0 THEN 'LOW_VALUE' ELSE 'DEFICIT' END AS customer_tier
    FROM src_customer c LEFT JOIN s_nation n ON c.c_nationkey = n.nation_key
    WHERE c.c_custkey IS NOT NULL
),
s_supplier AS (
    SELECT s.s_suppkey AS supplier_key, trim(s.s_name) AS supplier_name, n.nation_name, n.region_name
    FROM src_supplier s LEFT JOIN s_nation n ON s.s_nationkey = n.nation_key
    WHERE s.s_suppkey IS NOT NULL
),
s_part AS (
    SELECT p_partkey AS part_key, upper(trim(p_mfgr)) AS manufacturer, upper(trim(p_brand)) AS brand,
           upper(trim(p_type)) AS part_type, p_retailprice AS retail_price,
           CASE WHEN p_retailprice >= 1500 THEN 'PREMIUM' WHEN p_retailprice >= 1000 THEN 'STANDARD'
                ELSE 'ECONOMY' END AS price_category
    FROM src_part WHERE p_partkey IS NOT NULL AND p_retailprice > 0 AND p_size > 0
),
s_orders AS (
    SELECT o.o_orderkey AS order_key, o.o_custkey AS customer_key, c.customer_name,
           c.nation_name AS customer_nation, c.region_name AS customer_region,
           upper(trim(o.o_orderstatus)) AS order_status, o.o_totalprice AS total_price,
           o.o_orderdate AS order_date, CAST(year(o.o_orderdate) AS INTEGER) AS order_year,
           CASE WHEN upper(trim(o.o_orderpriority)) IN ('1-URGENT', '2-HIGH') THEN 'HIGH'
                WHEN upper(trim(o.o_orderpriority)) = '3-MEDIUM' THEN 'MEDIUM' ELSE 'LOW' END AS priority_group
    FROM src_orders o LEFT JOIN s_customer c ON o.o_custkey = c.customer_key
    WHERE o.o_orderkey IS NOT NULL AND o.o_totalprice > 0 AND o.o_orderdate IS NOT NULL
),
s_lines AS (
    SELECT l.l_orderkey AS order_key, l.l_partkey AS part_key, l.l_suppkey AS supplier_key,
           l.l_linenumber AS line_number, o.customer_key, o.customer_nation, o.customer_region,
           o.order_date, o.order_year, o.order_status, o.priority_group,
           p.manufacturer, p.brand, p.part_type, p.price_category AS part_price_category,
           s.nation_name AS supplier_nation, s.region_name AS supplier_region,
           l.l_quantity AS quantity, l.l_extendedprice AS extended_price,
           l.l_discount AS discount_rate, l.l_tax AS tax_rate,
           l.l_extendedprice * (1 - l.l_discount) AS discounted_price,
           l.l_extendedprice * (1 - l.l_discount) * (1 + l.l_tax) AS final_price,
           CAST(l.l_extendedprice AS DOUBLE) / CAST(l.l_quantity AS DOUBLE) AS unit_price,
           upper(trim(l.l_returnflag)) AS return_flag, upper(trim(l.l_linestatus)) AS line_status,
           l.l_shipdate AS ship_date, l.l_commitdate AS commit_date, l.l_receiptdate AS receipt_date,
           CASE WHEN l.l_shipdate <= l.l_commitdate THEN 'ON_TIME' ELSE 'LATE' END AS delivery_performance,
           CASE WHEN o.customer_region = s.region_name THEN 'DOMESTIC' ELSE 'INTERNATIONAL' END AS trade_type
    FROM src_lineitem l
    LEFT JOIN s_orders o ON l.l_orderkey = o.order_key
    LEFT JOIN s_part p ON l.l_partkey = p.part_key
    LEFT JOIN s_supplier s ON l.l_suppkey = s.supplier_key
    WHERE l.l_orderkey IS NOT NULL AND l.l_quantity > 0 AND l.l_extendedprice > 0
      AND l.l_shipdate <= l.l_receiptdate
)
