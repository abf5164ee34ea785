SELECT * FROM weekly_ops QUALIFY week_num = max(week_num) OVER ()
