SELECT * FROM region_targets WHERE week_num = (SELECT max(week_num) FROM weekly_ops)
