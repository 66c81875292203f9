"""Structured Streaming jobs that incrementally update counts and selections as reviews arrive."""
