"""Data sources and sinks: input folders, the warehouse, CSV files and scratch storage."""
