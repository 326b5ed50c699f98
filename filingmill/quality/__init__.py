"""Data quality rules, gates, monitors and audits for the loaded data."""
