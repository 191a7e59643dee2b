"""Scalable query plan helpers: lineage truncation, skew-resistant joins and ordering."""
