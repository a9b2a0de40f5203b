"""Data quality audits for raw feeds, rows dropped by the models, and corrected files."""
