"""Source-to-destination reconciliation."""
