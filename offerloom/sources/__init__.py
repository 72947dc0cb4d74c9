"""Readers and writers for Parquet, the Spark catalog and JDBC databases."""
