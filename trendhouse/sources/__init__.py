"""Sources and sinks: raw tables, landed files, partitioned Parquet and the catalog."""
