"""I/O for stored tables, delimited text, output tables and scratch space."""
