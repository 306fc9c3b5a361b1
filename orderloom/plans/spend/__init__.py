"""Spend analysis by month, category, supplier and article."""
