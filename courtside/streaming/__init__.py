"""Structured Streaming jobs over landed tables that keep growing."""
