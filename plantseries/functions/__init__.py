"""Column expressions for numbers, timestamps and sensor tags."""
