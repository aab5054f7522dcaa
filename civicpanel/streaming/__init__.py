"""Structured Streaming jobs over arriving sale registrations."""
