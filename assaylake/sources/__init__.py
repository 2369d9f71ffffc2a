"""I/O for input tables, CSV deliveries, the lake layout and scratch storage."""
