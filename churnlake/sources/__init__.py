"""Sources and sinks: CSV landing, file listing, Parquet/catalog/JDBC tables, JSON reports."""
