"""Profit statements, cost allocation and variance bridges."""
