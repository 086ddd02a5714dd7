"""Capacity planning for batches, schedules and backfills."""
