"""Structured Streaming jobs over the order change feed, orders and reviews."""
