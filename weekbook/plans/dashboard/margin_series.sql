-- Weekly gross margin, EBITDA margin and share of operating expense.
SELECT week_num, 'W' || week_num AS week_label,
       round_even(sum(revenue - cogs) / nullif(sum(revenue), 0) * 100 * 100, 0) / 100 AS gpm_pct,
       round_even(sum(revenue - cogs - opex) / nullif(sum(revenue), 0) * 100 * 100, 0) / 100 AS ebitda_pct,
       round_even(sum(opex) / nullif(sum(revenue), 0) * 100 * 100, 0) / 100 AS opex_pct
FROM weekly_ops GROUP BY week_num ORDER BY week_num
