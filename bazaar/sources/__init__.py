"""Sources and sinks: raw-zone readers, CSV exports, Parquet landing, catalog."""
