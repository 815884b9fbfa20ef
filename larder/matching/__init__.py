"""Similarity matching for records that have no shared join key."""
