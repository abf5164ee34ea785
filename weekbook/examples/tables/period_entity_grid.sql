SELECT unnest(generate_series(1, (SELECT max(week_num) FROM weekly_ops))) AS week_num, region FROM region_params
