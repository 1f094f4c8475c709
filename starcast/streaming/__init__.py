"""Structured Streaming jobs over incoming rating files and the rating feed."""
