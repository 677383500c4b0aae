"""Column expressions: JSON wire format, time, positions, ids and text."""
