"""Jobs and reports for employee and salary data."""
