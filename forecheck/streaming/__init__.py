"""Structured Streaming: restartable ingest, stateful counts and refreshed derived tables."""
