"""Secret detection in text using regex patterns and a trained sequence tagger."""
