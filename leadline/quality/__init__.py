"""Cross-table data quality checks: referential integrity, quantity reconciliation and linked order groups."""
