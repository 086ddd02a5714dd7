"""Sources and sinks for data and cursors: folders, Parquet tables and databases."""
