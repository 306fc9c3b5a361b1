"""Structured Streaming jobs for loading, monitoring and reporting.

Feed rows can arrive months late and must still be processed, so no job uses a watermark. Each job takes a
streaming DataFrame and a warehouse, and returns the started query.
"""
