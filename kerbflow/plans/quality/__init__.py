"""Data quality checks on the message logs, and reconciliation of the logs against the database."""
