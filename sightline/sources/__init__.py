"""Table sources and sinks: Parquet, CSV and JSON Lines files, and the shared work folder."""
