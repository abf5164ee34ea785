SELECT region, sum(orders)::BIGINT AS orders, avg(headcount) AS headcount,
       sum(orders) / nullif(avg(headcount), 0) AS orders_per_head
FROM weekly_ops GROUP BY region
