"""Structured Streaming jobs over ticks, archived polls and the JSON feed."""
