-- Each region's quarterly variance as a volume effect and a value effect.
SELECT region, (week_num + 12) // 13 AS quarter_num, sum(revenue) - sum(budget_revenue) AS revenue_variance,
       (sum(orders) - sum(budget_orders)) * sum(budget_revenue) / nullif(sum(budget_orders), 0) AS volume_effect,
       revenue_variance - volume_effect AS value_effect
FROM weekly_ops WHERE revenue + budget_revenue + orders + budget_orders IS NOT NULL
GROUP BY region, quarter_num
