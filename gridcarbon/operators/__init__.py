"""DataFrame transformations from ingested records to marts, and their shared utilities."""
