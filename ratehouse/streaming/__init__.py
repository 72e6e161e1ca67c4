"""Structured Streaming jobs over landed rate snapshots."""

__all__ = []
