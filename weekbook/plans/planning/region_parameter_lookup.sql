-- Each region's week as indexes of its planning parameters.
SELECT week_num, region, base_rev IS NOT NULL AS is_known,
       sum(revenue) / (base_rev * (1 + (week_num - 1) * 0.007::DOUBLE)) AS revenue_index,
       sum(fulfillment_cost) / nullif(sum(orders) * 48 * cost_factor, 0) AS cost_index,
       avg(headcount) / base_headcount AS staff_index
FROM weekly_ops LEFT JOIN region_params USING (region)
GROUP BY week_num, region, base_rev, cost_factor, base_headcount
