-- Each day's updates and their delays once the whole feed has arrived.
SELECT received_day, count(*) AS updates, count(*) FILTER (delay >= 7) AS overdue, max(delay)::INT AS max_delay_days,
       avg(delay) AS mean_delay_days
FROM (SELECT DISTINCT update_id, received_at::DATE AS received_day, received_day - week_start - 7 AS delay
      FROM ops_updates)
GROUP BY received_day
