"""Daily fleet reports: active vehicles and trip counts per region."""
