"""Audience splitting and campaign outcome analysis."""
