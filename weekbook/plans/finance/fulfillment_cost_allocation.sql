-- Logistics cost shared over categories by largest remainders, in integers.
WITH costs AS (
    SELECT week_num, region, sum(fulfillment_cost::BIGINT) AS cost
    FROM weekly_ops WHERE fulfillment_cost IS NOT NULL GROUP BY ALL
),
receivers AS (
    SELECT week_num, region, category, sum(orders) AS sold,
           sum(sum(orders)) OVER (PARTITION BY week_num, region) AS total
    FROM product_data WHERE category IS NOT NULL GROUP BY week_num, region, category HAVING sum(orders) > 0
),
quotas AS (
    SELECT *, (cost * sold % total + total) % total AS remainder, (cost * sold - remainder) // total AS whole
    FROM costs LEFT JOIN receivers USING (week_num, region)
),
turns AS (
    SELECT *, cost - sum(whole) OVER (PARTITION BY week_num, region) AS spare,
           row_number() OVER (PARTITION BY week_num, region ORDER BY remainder DESC, category) AS turn
    FROM quotas
)
SELECT week_num, region, category, coalesce(sold, 0)::BIGINT AS orders,
       coalesce(whole + (turn <= spare)::INT, cost)::BIGINT AS allocated_cost
FROM turns
