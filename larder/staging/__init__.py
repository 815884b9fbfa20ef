"""Staging layer: transforms the raw inputs into one cleaned and enriched food table."""
