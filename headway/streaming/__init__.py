"""Structured Streaming jobs over the position topic and the delay topic."""
