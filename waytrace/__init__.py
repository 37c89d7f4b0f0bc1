"""Ingestion, maintenance and analysis of GPS tracks on Apache Spark."""

__version__ = "0.1.0"
