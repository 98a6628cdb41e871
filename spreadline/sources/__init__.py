"""Sources and sinks: Parquet tables, season manifests, partitioned outputs."""
