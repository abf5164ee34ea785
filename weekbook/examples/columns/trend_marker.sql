SELECT week_num, region,
       if(revenue > budget_revenue, '▲ ', '▼ ')
           || printf('%.1f%%', abs((revenue - budget_revenue) / nullif(budget_revenue, 0) * 100)) AS against_budget
FROM weekly_ops
