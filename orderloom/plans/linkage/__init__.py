"""Record linkage: supplier records of the same firm, and orders linked by shared invoices."""
