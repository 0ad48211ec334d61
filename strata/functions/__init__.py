"""Column-level rules built from Spark's built-in expressions."""
