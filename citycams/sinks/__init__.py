"""Writers: the Parquet warehouse with keyed upserts, and SQL-database export."""
