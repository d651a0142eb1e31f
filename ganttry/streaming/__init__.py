"""Structured Streaming jobs. Each stores its output and checkpoint in a single folder."""
