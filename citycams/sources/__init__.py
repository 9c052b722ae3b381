"""Scans of landed report lines: each returns a typed DataFrame."""
