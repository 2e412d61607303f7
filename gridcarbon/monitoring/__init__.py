"""Data quality reports on missing, late, revised and implausible data."""
