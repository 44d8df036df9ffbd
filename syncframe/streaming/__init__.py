"""Structured Streaming jobs: the continuously maintained job snapshot and the
incremental sync."""
