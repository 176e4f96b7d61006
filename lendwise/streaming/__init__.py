"""Structured Streaming jobs over the loan feeds."""
