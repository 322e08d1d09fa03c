"""Structured Streaming versions of the footfall totals."""
