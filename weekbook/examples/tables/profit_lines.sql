SELECT week_num, region, revenue - discount AS net_revenue, revenue - cogs AS gross_profit,
       revenue - cogs - opex AS ebitda
FROM weekly_ops
