"""Compute the nutrient content of homemade recipes and compare them with products."""
