"""Fareline: ingest, model and report on taxi and for-hire trip records with Spark."""

__version__ = "0.1.0"
