"""Structured Streaming jobs over a landing folder of delivery files."""
