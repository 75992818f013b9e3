"""Structured Streaming jobs of the order feed."""
