"""Structured Streaming jobs over the transaction topic."""
