"""Star schema dimensions and fact table, plus the marts and queries built on them."""
