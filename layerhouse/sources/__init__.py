"""Sources: bronze table definitions, Parquet readers and the CSV extract parser."""
