"""Integer matrices in coordinate (COO) format."""
