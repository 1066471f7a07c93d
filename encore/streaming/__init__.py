"""Streaming ingest of play-file deliveries and the tables kept current by it."""
