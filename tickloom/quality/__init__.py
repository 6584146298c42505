"""Data quality checks. Each returns its violations as rows, or raises on any in strict mode."""
