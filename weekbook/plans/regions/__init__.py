"""Per-region time series analyses.

Reports are first aggregated by week and region, so a window partitioned by region holds at most one row per
week, regardless of how many reports the region submitted.
"""
