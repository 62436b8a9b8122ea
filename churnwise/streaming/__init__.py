"""Structured Streaming jobs: running customer activity and request scoring."""
