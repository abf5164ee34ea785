-- The account of each handed-in file once all its lines have arrived.
WITH split AS (
    SELECT file_name, coalesce(line_text, '') = '' OR starts_with(line_text, 'week_num,') AS blank,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){13}') AS shaped,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
    FROM ops_csv_lines
),
judged AS (
    SELECT *, coalesce(
        NOT blank AND shaped AND regexp_full_match(f[1], '[0-9]+')
        AND regexp_full_match(f[2], '\d{4}-\d\d-\d\d') AND f[3] <> ''
        AND try_cast(f[2] AS DATE) - DATE '2024-01-01' = 7 * (try_cast(f[1] AS BIGINT)::HUGEINT - 1)
        AND list_bool_and([regexp_full_match(n, '(-?[0-9]+(\.[0-9]+)?)?') FOR n IN f[4:10]])
        AND list_bool_and([n = '' OR regexp_full_match(n, '[0-9]+') AND try_cast(n AS BIGINT) IS NOT NULL
                           FOR n IN f[11:13]]),
        false) AS good
    FROM split
)
SELECT file_name, count(*) FILTER (blank) AS skipped, count(*) FILTER (good) AS loaded,
       count(*) FILTER (NOT blank AND NOT good) AS rejected, sum(try_cast(f[4] AS DOUBLE)) FILTER (good) AS revenue
FROM judged GROUP BY file_name
