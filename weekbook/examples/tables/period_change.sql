SELECT *, lag(fulfillment_cost) OVER (ORDER BY week_num) AS previous, fulfillment_cost - previous AS change,
       change * 100 / nullif(previous, 0) AS change_pct
FROM (SELECT week_num, sum(fulfillment_cost) AS fulfillment_cost FROM weekly_ops GROUP BY week_num)
