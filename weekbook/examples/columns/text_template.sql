SELECT week_num, region,
       region || ', W' || week_num || ' from ' || week_start AS title
FROM weekly_ops
