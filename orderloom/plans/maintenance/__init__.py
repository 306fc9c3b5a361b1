"""Maintenance jobs that modify existing rows, which the insert-only load never does."""
