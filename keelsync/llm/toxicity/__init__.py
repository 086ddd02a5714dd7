"""Toxicity scoring with a weakly supervised classifier."""
