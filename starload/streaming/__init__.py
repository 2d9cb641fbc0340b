"""Structured Streaming jobs: continuous fact loads, monitors and customer upserts."""
