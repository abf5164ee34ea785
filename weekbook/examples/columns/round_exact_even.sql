SELECT week_num, region,
       printf('%.2f', marketing_spend / nullif(revenue, 0) * 100)::DOUBLE AS marketing_pct
FROM weekly_ops
