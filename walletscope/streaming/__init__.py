"""Structured Streaming curation of deliveries that arrive as files."""
