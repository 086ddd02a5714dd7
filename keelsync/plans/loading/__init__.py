"""Merging rows into destination tables and maintaining those tables."""
