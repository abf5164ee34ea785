"""Short, runnable examples to use as templates for custom reports, each named after the building block it shows.

Each example runs a simple query over a full input table and is tested against its accompanying reference SQL.
"""
