"""Statistics over the enriched foods and the product export."""
