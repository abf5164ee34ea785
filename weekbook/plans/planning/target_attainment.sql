-- Each region's week judged by its own five targets.
WITH verdicts AS (
    SELECT week_num, region, sum(revenue) >= max(revenue_target) AS met_revenue,
           sum(orders) >= max(orders_target) AS met_orders,
           sum(revenue - cogs) * 100 / nullif(sum(revenue), 0) >= max(gpm_target_pct) AS met_gpm,
           sum(revenue - cogs - opex) * 100 / nullif(sum(revenue), 0) >= max(ebitda_target_pct) AS met_ebitda,
           sum(fulfillment_cost) / nullif(sum(orders), 0) <= max(cpo_target) AS met_cpo
    FROM weekly_ops LEFT JOIN (SELECT DISTINCT * FROM region_targets) USING (week_num, region)
    GROUP BY week_num, region
)
SELECT * EXCLUDE (five), list_count(five)::INT AS targets_judged,
       len(list_filter(five, lambda met: met))::INT AS targets_met
FROM (SELECT *, [met_revenue, met_orders, met_gpm, met_ebitda, met_cpo] AS five FROM verdicts)
