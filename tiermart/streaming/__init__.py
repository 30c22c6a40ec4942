"""Structured Streaming jobs: exactly-once bronze landing and the continuously updated mart."""
