"""Fact tables: row-level report metrics, category allocation, order rollups and restatements."""
