"""Column expressions for parsing, bucketing, labels and timestamps."""
