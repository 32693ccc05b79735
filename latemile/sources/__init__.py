"""Table sources and sinks: Parquet directories, CSV files, catalogs and databases."""
