"""CSV file ingestion, and CSV export of tables and reports."""
