"""Products and the lookup table of product code descriptions."""
