"""Structured Streaming loads: landed lines processed as they arrive."""
