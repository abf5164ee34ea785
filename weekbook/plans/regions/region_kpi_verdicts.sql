-- The five verdicts on each region's own latest week and worst category.
WITH latest AS (
    SELECT region, week_num,
           (sum(revenue) - sum(budget_revenue)) * 100 / nullif(sum(budget_revenue), 0) AS var,
           sum(revenue - cogs) * 100 / nullif(sum(revenue), 0) AS gpm,
           sum(fulfillment_cost) / nullif(sum(orders), 0) AS cpo,
           sum(revenue - cogs - opex) * 100 / nullif(sum(revenue), 0) AS ebitda
    FROM weekly_ops GROUP BY region, week_num QUALIFY week_num = max(week_num) OVER (PARTITION BY region)
),
rates AS (
    SELECT region, category, round((sum(returns) * 100 / nullif(sum(orders), 0))::TEXT::DECIMAL(38, 18), 2) AS rate
    FROM product_data WHERE category IS NOT NULL GROUP BY ALL HAVING rate IS NOT NULL
),
worst AS (SELECT * FROM rates QUALIFY row_number() OVER (PARTITION BY region ORDER BY rate DESC, category) = 1)
SELECT region, week_num,
       coalesce(round(var::TEXT::DECIMAL(38, 18), 2) >= 0, false) AS budget_good,
       coalesce(round(gpm::TEXT::DECIMAL(38, 18), 2) BETWEEN 38 AND 42, false) AS gpm_good,
       coalesce(round(cpo::TEXT::DECIMAL(38, 18), 2) <= 52, false) AS cpo_good,
       coalesce(round(ebitda::TEXT::DECIMAL(38, 18), 2) >= 15, false) AS ebitda_good,
       category AS worst_category, rate::DOUBLE AS worst_rate_pct, coalesce(rate <= 10, false) AS returns_good
FROM latest LEFT JOIN worst USING (region)
