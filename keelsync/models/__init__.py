"""Models trained on run logs and events, each evaluated against a simple baseline."""
