"""I/O for input tables, text files, stored tables and scratch space."""
