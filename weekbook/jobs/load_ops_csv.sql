-- The status and the typed values of every handed-in CSV line.
WITH split AS (
    SELECT line_id, line_text, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){13}') AS shaped,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM ops_csv_lines
),
judged AS (
    SELECT line_id, f, CASE
        WHEN coalesce(line_text, '') = '' OR starts_with(line_text, 'week_num,') THEN 'skipped'
        WHEN NOT shaped THEN 'bad_shape'
        WHEN len([n FOR n IN f[1:1] || f[11:13]
                  IF n IS NOT NULL AND (NOT regexp_full_match(n, '[0-9]+') OR try_cast(n AS BIGINT) IS NULL)]) > 0
          OR len([n FOR n IN f[4:10] IF NOT regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?')]) > 0
          OR f[2] IS NOT NULL AND (NOT regexp_full_match(f[2], '\d{4}-\d\d-\d\d') OR try_cast(f[2] AS DATE) IS NULL)
        THEN 'bad_value'
        WHEN try_cast(f[2] AS DATE) - DATE '2024-01-01' = 7 * (try_cast(f[1] AS HUGEINT) - 1)
         AND f[3] IS NOT NULL THEN 'loaded'
        ELSE 'bad_key' END AS status
    FROM split
)
SELECT line_id, status, v[1]::BIGINT AS week_num, v[2]::DATE AS week_start, v[3] AS region, v[4]::DOUBLE AS revenue,
       v[5]::DOUBLE AS discount, v[6]::DOUBLE AS budget_revenue, v[7]::DOUBLE AS cogs, v[8]::DOUBLE AS opex,
       v[9]::DOUBLE AS marketing_spend, v[10]::DOUBLE AS fulfillment_cost, v[11]::BIGINT AS orders,
       v[12]::BIGINT AS budget_orders, v[13]::BIGINT AS headcount
FROM (SELECT *, CASE WHEN status = 'loaded' THEN f END AS v FROM judged)
