"""Data-quality audits of dropped records, duplicates, tracking gaps and missed revenue."""
