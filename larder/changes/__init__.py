"""Product change feed processing: upserts, diffs, history and incremental aggregates."""
