"""Food, tag and ingredient graphs represented as node and edge tables."""
