"""Ingestion and top-article reports for an encyclopedia's hourly page view counts."""
