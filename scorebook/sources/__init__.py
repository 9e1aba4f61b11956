"""Data sources and sinks: input tables, match files, versioned stores and SQL databases."""
