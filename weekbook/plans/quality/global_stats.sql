-- A profile of every measure of both fact tables.
WITH entries AS (
    SELECT 'weekly_ops' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (week_num, week_start, region))::DOUBLE FROM weekly_ops)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_data', *
    FROM (SELECT revenue, orders::DOUBLE AS orders, returns::DOUBLE AS returns FROM product_data)
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(*)))
)
SELECT table_name, measure, count(amount) AS value_count, count(*) - count(amount) AS null_count,
       count(DISTINCT amount) AS distinct_count, min(amount) AS min_value, max(amount) AS max_value,
       sum(amount) AS total
FROM entries GROUP BY table_name, measure
