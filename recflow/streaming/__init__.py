"""Structured Streaming routes from a message stream into event tables."""
