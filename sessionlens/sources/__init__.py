"""Readers and writers: Parquet tables, SQL views and JDBC databases."""
