"""Data quality checks for input folders, run before any job processes them."""
