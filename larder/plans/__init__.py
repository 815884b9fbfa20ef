"""End-to-end jobs: ingestion, staging, production and graph load, run separately or together."""
