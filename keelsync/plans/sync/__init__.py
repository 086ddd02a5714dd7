"""End-to-end runs of the incremental sync."""
