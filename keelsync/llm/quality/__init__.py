"""Document quality filtering with interpretable rules learned from labelled data."""
