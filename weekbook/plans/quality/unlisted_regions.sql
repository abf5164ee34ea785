-- Names without parameters in the restated reports, each with the one listed name that it resembles, if any.
WITH winners AS (
    SELECT week_num, region, revenue FROM ops_updates
    QUALIFY row_number() OVER (PARTITION BY week_num, region ORDER BY received_at DESC, update_id DESC) = 1
),
restated AS (
    SELECT week_num, region, revenue FROM weekly_ops ANTI JOIN winners USING (week_num, region)
    UNION ALL
    SELECT * FROM winners
),
unlisted AS (
    SELECT region, count(*) AS reports, sum(revenue) AS revenue
    FROM restated ANTI JOIN region_params USING (region) GROUP BY region
)
SELECT u.region, reports, revenue, if(count(p.region) = 1, min(p.region), NULL) AS suggested_region
FROM unlisted AS u LEFT JOIN region_params AS p
  ON regexp_extract_all(lower(u.region), '[^ ]+') = regexp_extract_all(lower(p.region), '[^ ]+')
GROUP BY u.region, reports, revenue
