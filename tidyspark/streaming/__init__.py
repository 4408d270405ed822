"""Structured Streaming jobs over the layoff feed."""
