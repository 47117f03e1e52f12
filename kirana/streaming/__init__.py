"""Structured Streaming jobs that keep derived tables current from arriving order files."""
