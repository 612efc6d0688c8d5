"""Data quality checks: suite definitions, reporting, and queries for failing rows."""
