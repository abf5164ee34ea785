SELECT week_num, region,
       format('{:,}', orders) AS orders_text
FROM weekly_ops
