"""Reading and writing tables: Parquet sources, landing folders, CSV exports,
JDBC databases, keyed merges and cursor extracts."""
