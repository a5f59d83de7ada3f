"""Column expressions, and the small NumPy and XML helpers that run inside tasks."""
