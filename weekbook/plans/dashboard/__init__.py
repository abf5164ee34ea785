"""Datasets for the dashboard sheets. Data-dependent colours are exposed as status columns.

Flags and verdicts are computed from values already rounded to two decimals, and display text is formatted
from those same rounded values, so a verdict never contradicts the stored value.
"""
