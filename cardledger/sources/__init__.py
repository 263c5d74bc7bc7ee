"""Sources and sinks: CSV files, topics, the chunked table and SQL databases."""
