"""Ready queries and jobs. Each takes a session and a `Config`, or just a folder of Parquet tables for a trial run."""
