-- The fit of the formula plan under twenty pairs of growth rate and budget factor.
WITH cells AS (
    SELECT week_num, base_rev, sum(revenue) AS actual
    FROM weekly_ops JOIN region_params USING (region) WHERE revenue IS NOT NULL GROUP BY week_num, region, base_rev
),
growths AS (SELECT *, unnest([3, 5, 7, 9, 11]) AS growth_per_mille FROM cells),
factors AS (SELECT *, unnest([96, 98, 100, 102]) AS factor_pct FROM growths),
planned AS (
    SELECT *, base_rev * (1 + (week_num - 1) * (growth_per_mille / 1000)) * (factor_pct / 100) AS exact,
           printf('%.0f', exact)::DOUBLE AS plan
    FROM factors
)
SELECT growth_per_mille, factor_pct, count(*) AS cells, count(*) FILTER (actual >= plan) AS cells_met,
       sum(plan) AS plan_total, 100 * sum(abs(actual - plan)) / nullif(sum(abs(actual)), 0) AS error_pct
FROM planned GROUP BY growth_per_mille, factor_pct
