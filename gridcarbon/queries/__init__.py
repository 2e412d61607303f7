"""Predefined queries: each takes a session and a folder of input tables and returns a DataFrame.

A query supplies the inputs and default parameters for one library job, and casts decimals to
doubles. Jobs that write use a temporary warehouse, so the input folder is never modified. Most
queries have an equivalent DuckDB SQL statement alongside them, which the tests use as a
reference.
"""
