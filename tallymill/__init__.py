"""Spark jobs that turn raw text, logs, observations and purchases into tables, reports and models."""

__version__ = "0.2.0"
