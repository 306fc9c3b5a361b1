"""Data quality: feed cleansing, validation and profiling, and constraint checks on the stored tables."""
