"""Column expressions for geometry, time bucketing, vectors and strict string casting."""
