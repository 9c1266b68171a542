"""Sources and sinks: raw Parquet tables, landed page logs and warehouse tables."""
