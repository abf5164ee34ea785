"""Analyses of the category facts: returns, mix, reach and concentration."""
