"""Toxicity scoring with weak supervision."""
