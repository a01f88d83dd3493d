"""Tables written by Spark as plain Parquet folders, and their catalog entries."""
