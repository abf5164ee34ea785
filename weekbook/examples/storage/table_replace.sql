SELECT DISTINCT * EXCLUDE (week_start) FROM region_targets
