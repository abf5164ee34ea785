SELECT region, count(*) AS restated_weeks FROM (SELECT DISTINCT region, week_num FROM ops_updates) GROUP BY region
