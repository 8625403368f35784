"""Structured Streaming jobs over newly landed feed versions."""
