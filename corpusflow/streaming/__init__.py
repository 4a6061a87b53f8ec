"""Structured Streaming jobs over the run-update feed."""
