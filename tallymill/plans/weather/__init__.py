"""Daily weather observations from CSV: ingestion, corrections, data quality and temperature ranges."""
