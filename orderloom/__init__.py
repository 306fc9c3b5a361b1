"""Orderloom: load a manually entered purchase-order feed into clean tables and build reports with Spark."""

__version__ = "0.1.0"
