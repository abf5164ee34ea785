SELECT week_num, region,
       DATE '2024-01-01' + (7 * week_num)::INT AS due_on
FROM weekly_ops
