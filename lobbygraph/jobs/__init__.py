"""File-based batch jobs. Each takes its paths as arguments and never overwrites existing data."""
