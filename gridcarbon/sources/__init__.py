"""Readers and writers: Parquet tables, JSON, CSV, the paginated API, JDBC and the catalog."""
