"""Structured Streaming jobs on the purchase topic."""
