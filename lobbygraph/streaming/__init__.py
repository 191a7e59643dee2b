"""Restartable Structured Streaming jobs that incrementally maintain persisted tables."""
