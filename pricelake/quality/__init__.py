"""Data quality checks, the suite that gates publication, and reports that trace invalid rows to their source."""
