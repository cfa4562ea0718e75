"""Structured Streaming jobs over quote deliveries."""
