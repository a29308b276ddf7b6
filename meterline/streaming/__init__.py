"""Structured Streaming jobs that incrementally update tables as trips and fares arrive."""
