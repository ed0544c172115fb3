"""Column expressions: report periods, durations, page range lists and report text."""
