"""Structured Streaming stages of the consumer and their sinks."""
