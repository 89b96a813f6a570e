"""Data quality audits for missing, late, duplicate or anomalous data."""
