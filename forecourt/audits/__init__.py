"""Data quality audits that detect missing, duplicate or incorrect rows in tables, feeds and views."""
