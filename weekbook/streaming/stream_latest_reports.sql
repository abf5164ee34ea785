-- The current version of each report once the whole feed has arrived.
SELECT * EXCLUDE (update_id, received_at, note), update_id, received_at,
       count(*) OVER (PARTITION BY week_num, region) AS versions
FROM (SELECT DISTINCT * FROM ops_updates)
QUALIFY row_number() OVER (PARTITION BY week_num, region ORDER BY received_at DESC, update_id DESC) = 1
