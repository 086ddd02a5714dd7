"""Cursor-based incremental extraction from the source."""
