"""Metrics, alerts and audits from the run log and the cursor history."""
