"""Data quality audits for the source tables and amortised revenue."""
