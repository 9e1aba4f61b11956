"""Data quality checks that detect problems before they affect reports."""
