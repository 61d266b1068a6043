"""Structured Streaming jobs and the keyed state that they share."""
