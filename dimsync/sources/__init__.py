"""Data sources: Parquet archives, broker topics and relational databases."""
