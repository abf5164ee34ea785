-- The rows and the revenue of each published report.
WITH weeks AS (SELECT week_num, count(*) AS reports, sum(revenue) AS revenue FROM weekly_ops GROUP BY week_num),
controls(names, row_count, revenue_total) AS (
    SELECT ['revenue_vs_budget', 'revenue_growth', 'rolling_revenue', 'ebitda_margin_trend', 'weekly_kpi_summary'],
           count(*), sum(revenue) FROM weeks
    UNION ALL
    SELECT ['gross_margin_trend', 'cost_per_order_ranking'], count(*), NULL FROM weekly_ops
    UNION ALL
    SELECT ['headcount_productivity'], count(*), sum(revenue) FROM weekly_ops
    UNION ALL
    SELECT ['latest_region_scorecard'], count(*), sum(revenue)
    FROM weekly_ops WHERE week_num = (SELECT max(week_num) FROM weeks)
    UNION ALL
    SELECT ['category_returns'], count(DISTINCT [category]), sum(revenue) FROM product_data
    UNION ALL
    SELECT ['weekly_summary_preview'], count(*), sum(revenue) FROM (SELECT * FROM weeks ORDER BY week_num LIMIT 4)
)
SELECT unnest(names) AS report, row_count, revenue_total FROM controls
