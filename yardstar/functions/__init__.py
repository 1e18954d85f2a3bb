"""Column expressions for time, exact arithmetic and text."""
