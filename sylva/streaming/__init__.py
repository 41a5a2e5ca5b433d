"""Structured Streaming jobs over loss deliveries."""
