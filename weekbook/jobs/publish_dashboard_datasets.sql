-- The sheet and the rows of each published dashboard dataset.
WITH controls(dataset, sheet, row_count) AS (
    VALUES ('kpi_cards', 1, 6),
           ('weekly_kpi_table', 1, (SELECT count(DISTINCT week_num) FROM weekly_ops)),
           ('revenue_budget_series', 2, (SELECT count(DISTINCT week_num) FROM weekly_ops)),
           ('margin_series', 2, (SELECT count(DISTINCT week_num) FROM weekly_ops)),
           ('region_scorecard_table', 3, (SELECT count(DISTINCT region) FROM weekly_ops)),
           ('kpi_commentary', 4, 5),
           ('category_risk_table', 5, (SELECT count(DISTINCT [category]) FROM product_data))
)
SELECT *, (SELECT max(week_num) FROM weekly_ops) AS week_num,
       (SELECT min(week_start) FROM weekly_ops GROUP BY week_num ORDER BY week_num DESC LIMIT 1) AS week_start
FROM controls
