SELECT week_num, avg(headcount) AS headcount, avg(orders) AS orders FROM weekly_ops GROUP BY week_num
