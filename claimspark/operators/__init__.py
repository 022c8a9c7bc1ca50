"""Reusable DataFrame operators: run selection, aggregation, ranking, checks, contracts."""
