SELECT week_num, region,
       CASE WHEN margin BETWEEN 38 AND 42 THEN 'within' WHEN margin < 38 THEN 'below'
            WHEN margin > 42 THEN 'above' END AS margin_standing
FROM (SELECT *, (revenue - cogs) * 100 / nullif(revenue, 0) AS margin FROM weekly_ops)
