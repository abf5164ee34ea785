SELECT * FROM region_targets
