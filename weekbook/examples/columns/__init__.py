"""Examples of the column functions."""
