"""Structured Streaming queries that maintain result tables and resume from checkpoints."""
