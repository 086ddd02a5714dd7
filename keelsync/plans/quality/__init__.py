"""Data quality checks for loads, destinations and raw text."""
