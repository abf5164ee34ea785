SELECT week_num, region,
       round((opex / nullif(headcount, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS opex_per_head
FROM weekly_ops
