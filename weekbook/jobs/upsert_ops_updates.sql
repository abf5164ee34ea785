-- The weekly facts after each week and region's latest update has replaced its reports.
WITH winners AS (
    SELECT * EXCLUDE (received_at, note) FROM ops_updates
    QUALIFY row_number() OVER (PARTITION BY week_num, region ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT * FROM weekly_ops ANTI JOIN winners USING (week_num, region)
UNION ALL BY NAME
SELECT * FROM winners
