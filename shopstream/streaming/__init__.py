"""Structured Streaming jobs and their stateful building blocks."""
