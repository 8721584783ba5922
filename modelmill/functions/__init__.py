"""Column expressions and Arrow/NumPy conversion helpers for use inside tasks."""
