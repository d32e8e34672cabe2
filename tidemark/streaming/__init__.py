"""Structured Streaming jobs with restart-safe, split-independent keyed sinks."""
