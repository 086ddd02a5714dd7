"""Repair role ordering in conversations and render them for training."""
