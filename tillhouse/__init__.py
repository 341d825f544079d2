"""Tillhouse: an online shop's data warehouse, built from Spark DataFrame jobs."""

__version__ = "0.1.0"
