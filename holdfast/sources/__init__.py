"""Readers and writers for input tables, CSV files and the warehouse maintained by the jobs."""
