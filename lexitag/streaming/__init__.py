"""Structured Streaming jobs over the retail listing feed."""
