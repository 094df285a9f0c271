"""Structured Streaming jobs that keep facts, metrics and alerts up to date."""
