"""Structured Streaming jobs over the live price, spot and snapshot feeds."""
