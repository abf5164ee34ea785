-- Order lines rolled up by week, region and category.
WITH lines AS (
    SELECT lineitem.*, date_trunc('week', o_orderdate)::DATE AS week_start, r_name, p_type
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey AND o_orderdate IS NOT NULL
    LEFT JOIN customer ON c_custkey = o_custkey LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = n_regionkey LEFT JOIN part ON p_partkey = l_partkey
)
SELECT (week_start - min(week_start) OVER ()) // 7 + 1 AS week_num, week_start, r_name AS region, p_type AS category,
       sum(l_extendedprice) AS revenue, sum(l_extendedprice * l_discount) AS discount,
       count(DISTINCT l_orderkey) AS orders, count(DISTINCT l_orderkey) FILTER (l_returnflag = 'R') AS returns
FROM lines GROUP BY week_start, r_name, p_type
