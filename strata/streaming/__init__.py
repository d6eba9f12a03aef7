"""Structured Streaming jobs over landed delta lines."""
