"""Batch jobs that read and write a warehouse: load, build, refresh, audit and restore."""
