"""Structured Streaming jobs that never drop late data and resume exactly where they stopped."""
