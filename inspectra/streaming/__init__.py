"""Structured Streaming forms of the Direct load and the monthly counts."""
