"""DataFrame operators that transform raw player records into matches."""
