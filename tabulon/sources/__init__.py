"""I/O for text folders, record layouts, stored tables and scratch space."""
