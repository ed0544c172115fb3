"""Reusable DataFrame operators: filters, lineage joins, aggregates, leaderboards."""
