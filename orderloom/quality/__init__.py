"""Data quality checks for stored tables and diagnostics for source feeds."""
