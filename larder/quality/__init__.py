"""Data quality checks for invalid values, missing mappings and data lost to deduplication."""
