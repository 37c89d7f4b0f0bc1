"""Column expressions for coordinates, timestamps, text parsing and table conventions."""
