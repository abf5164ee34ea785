"""Data quality checks to run before reporting: profiling, row validation, gap detection and reconciliation."""
