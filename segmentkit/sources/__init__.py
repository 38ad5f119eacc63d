"""Sources and sinks: Parquet and CSV files, JDBC databases and committed snapshots."""
