-- Each region's category rows against its weekly report.
WITH both_tables AS (
    SELECT week_num, region, revenue, orders, true AS is_report FROM weekly_ops
    UNION ALL
    SELECT week_num, region, revenue, orders, false FROM product_data
)
SELECT week_num, region, count(*) FILTER (is_report) AS ops_rows, count(*) FILTER (NOT is_report) AS category_rows,
       sum(revenue) FILTER (is_report) AS ops_revenue, sum(revenue) FILTER (NOT is_report) AS category_revenue,
       category_revenue - ops_revenue AS revenue_gap,
       (sum(orders) FILTER (NOT is_report) - sum(orders) FILTER (is_report))::BIGINT AS orders_gap,
       CASE WHEN ops_rows = 0 THEN 'no_ops' WHEN category_rows = 0 THEN 'no_categories'
            WHEN revenue_gap IS NULL THEN 'unknown' WHEN abs(revenue_gap) < category_rows THEN 'matched'
            ELSE 'mismatched' END AS status
FROM both_tables GROUP BY week_num, region
