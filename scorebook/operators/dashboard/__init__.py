"""Dashboard datasets: one table per visual, plus filters, pre-aggregations and samples for fast queries."""
