"""Structured Streaming jobs over the order-line change log."""
