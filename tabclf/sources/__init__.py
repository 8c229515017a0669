"""Reading and writing tables: Parquet tables by name, delimited text in and out."""
