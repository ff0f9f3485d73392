"""Sources and sinks: nested exports, CSV files, manifests, Parquet tables and databases."""
