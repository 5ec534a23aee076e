"""Structured Streaming jobs that update tables incrementally from releases and fact deliveries."""
