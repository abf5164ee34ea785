-- The number of rows that breach each rule, per table and week.
WITH facts AS (
    SELECT 'weekly_ops' AS table_name, week_num, week_start, region, NULL AS category,
           [revenue, discount, budget_revenue, cogs, opex, marketing_spend, fulfillment_cost, orders, budget_orders,
            headcount] AS measures,
           [if(0 IN (revenue, budget_revenue, orders, headcount), 'zero_divisor', NULL)] AS own_rules
    FROM weekly_ops
    UNION ALL
    SELECT 'product_data', week_num, week_start, region, category, [revenue, orders, returns],
           [if(category IS NULL, 'null_category', NULL), if(returns > orders, 'returns_over_orders', NULL)]
    FROM product_data
),
checked AS (
    SELECT table_name, week_num, own_rules || [
        if(list_count(measures) < len(measures), 'null_measure', NULL),
        if(list_min(measures) < 0, 'negative_measure', NULL),
        if(region NOT IN (SELECT region FROM region_params), 'unknown_region', NULL),
        if(row_number() OVER same_row > 1, 'exact_copy', NULL),
        if(count(*) OVER same_key > count(*) OVER same_row, 'conflicting_key', NULL)] AS rules
    FROM facts
    WINDOW same_key AS (PARTITION BY table_name, week_num, region, category),
           same_row AS (PARTITION BY table_name, week_num, region, category, week_start, measures)
)
SELECT table_name, week_num, rule, count(*) AS bad_rows
FROM (SELECT *, unnest(rules) AS rule FROM checked) WHERE rule IS NOT NULL GROUP BY ALL
