"""The report's metrics, the assembled report row, scheduled runs and backfills."""
