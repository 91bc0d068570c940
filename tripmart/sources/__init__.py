"""Sources and sinks: Parquet tables, CSV extracts, JDBC, full-refresh loads and the audit log."""
