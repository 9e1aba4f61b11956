"""Scorebook: ball-by-ball cricket data engineering and analytics on PySpark."""

__version__ = "0.1.0"
