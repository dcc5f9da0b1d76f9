"""Web server access logs: ingestion into a keyed table and traffic reports by host, path and day."""
