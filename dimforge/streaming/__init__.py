"""Structured Streaming jobs over the brokerage feeds."""
