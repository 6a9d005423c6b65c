"""Structured Streaming forms of the jobs; each returns its sink once the input is exhausted."""

__all__ = [
]
