"""Structured Streaming jobs that incrementally update archives and tables and resume from checkpoints."""
