"""Structured Streaming jobs over the request feed."""
