"""Shared utilities for the text operators: word batches, packed shuffles, training samples and column handling."""
