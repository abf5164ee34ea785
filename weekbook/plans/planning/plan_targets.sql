-- Formula targets for every listed region and week.
WITH grid AS (
    SELECT *, unnest(generate_series(1, (SELECT max(week_num) FROM weekly_ops))) AS week_num FROM region_params
)
SELECT week_num, DATE '2024-01-01' + (7 * (week_num - 1))::INT AS week_start, region,
       printf('%.0f', base_rev * growth * 0.98::DOUBLE)::DOUBLE AS revenue_target,
       trunc(base_orders * growth * 0.98::DOUBLE)::BIGINT AS orders_target, 38.5::DOUBLE AS gpm_target_pct,
       printf('%.2f', 48 * cost_factor)::DOUBLE AS cpo_target, 15::DOUBLE AS ebitda_target_pct
FROM (SELECT *, 1 + (week_num - 1) * 0.007::DOUBLE AS growth FROM grid)
