"""Streaming ingestion and least-squares regression for a topic of 'x y' messages."""
