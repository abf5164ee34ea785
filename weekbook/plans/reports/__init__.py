"""Standard KPI reports and load summaries. Values are rounded half away from zero."""
