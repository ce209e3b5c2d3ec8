"""Column expressions for plant-local timestamps, logged values and raw file paths."""
