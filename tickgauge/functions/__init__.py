"""Column expressions for time bins, JSON fields and price statistics."""
