"""Common utilities for shared storage, checkpointing, skew handling and ranking."""
