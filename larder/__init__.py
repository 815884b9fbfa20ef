"""Larder: cleaning, warehousing and analysis of food and nutrition catalogues on Spark."""

__version__ = "0.2.0"
