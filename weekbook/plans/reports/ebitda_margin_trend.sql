-- The weekly EBITDA margin and the mean of the last four.
WITH weeks AS (
    SELECT week_num, min(week_start) AS week_start, sum(revenue) AS revenue, sum(revenue - cogs - opex) AS ebitda
    FROM weekly_ops GROUP BY week_num
),
rolled AS (SELECT *, avg(ebitda / nullif(revenue, 0)) OVER (ORDER BY week_num ROWS 3 PRECEDING) AS mean FROM weeks)
SELECT week_num, week_start, revenue, ebitda,
       round((ebitda * 100 / nullif(revenue, 0))::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS ebitda_margin_pct,
       round((mean * 100)::TEXT::DECIMAL(38, 18), 2)::DOUBLE AS rolling_ebitda_margin
FROM rolled ORDER BY week_num
