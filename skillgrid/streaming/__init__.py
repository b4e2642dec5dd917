"""Structured Streaming jobs over rating deliveries."""
