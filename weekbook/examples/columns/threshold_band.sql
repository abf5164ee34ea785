SELECT week_num, region,
       CASE WHEN orders >= 10000 THEN 'large' WHEN orders >= 1000 THEN 'medium' ELSE 'small' END AS size
FROM weekly_ops
