"""I/O for raw file deliveries, the table store, exports and scratch space."""
