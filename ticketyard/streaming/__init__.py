"""Structured Streaming jobs over the landing folder of weekly ticket files."""
