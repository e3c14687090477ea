"""Structured Streaming jobs that update tables as receipts, lines and changes arrive."""
