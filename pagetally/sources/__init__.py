"""Sources and sinks: typed table scans, JDBC reads, staging and report tables."""
