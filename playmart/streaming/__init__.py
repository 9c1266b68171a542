"""Structured Streaming jobs over the landing log of game pages."""
