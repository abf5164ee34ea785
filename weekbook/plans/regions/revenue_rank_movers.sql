-- Each region's weekly revenue rank beside its rank in the calendar week before.
WITH ranks AS (
    SELECT week_num, region, sum(revenue) AS revenue,
           rank() OVER (PARTITION BY week_num ORDER BY sum(revenue) DESC) AS revenue_rank
    FROM weekly_ops WHERE revenue IS NOT NULL GROUP BY week_num, region
)
SELECT r.*, earlier.revenue_rank AS previous_rank, earlier.revenue_rank - r.revenue_rank AS places_gained
FROM ranks AS r LEFT JOIN ranks AS earlier ON earlier.region = r.region AND earlier.week_num = r.week_num - 1
