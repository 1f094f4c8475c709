"""NumPy steps that a task applies to one bounded slice of its rows."""
