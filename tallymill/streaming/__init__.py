"""Structured Streaming utilities: sources, checkpointed query execution, and changelog publishing."""
