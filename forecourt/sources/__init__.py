"""Readers and writers: Parquet tables, CSV folders, stored pages and upserted tables."""
