"""Star schema and reports for article and author counts per journal and period."""
