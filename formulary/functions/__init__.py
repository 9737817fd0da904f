"""Column expressions over equation text."""
