-- ABC classes of region and category pairs by cumulative revenue.
WITH pairs AS (
    SELECT region, category, sum(revenue) AS revenue
    FROM product_data WHERE category IS NOT NULL GROUP BY ALL HAVING sum(revenue) > 0
),
running AS (
    SELECT *, row_number() OVER w AS position, sum(revenue) OVER w AS so_far, sum(revenue) OVER () AS total
    FROM pairs WINDOW w AS (ORDER BY revenue DESC, region, category)
)
SELECT region, category, revenue, position, so_far * 100 / total AS cumulative_pct,
       CASE WHEN (so_far - revenue) * 100 < 80 * total THEN 'A'
            WHEN (so_far - revenue) * 100 < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM running
