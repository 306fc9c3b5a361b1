"""Load the flat feed into the supplier, order, line and payment tables."""
