SELECT region, base_rev, cost_factor, rank() OVER (ORDER BY base_rev DESC) AS revenue_rank,
       rank() OVER (ORDER BY cost_factor DESC) AS cost_rank
FROM region_params
