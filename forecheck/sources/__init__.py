"""Landed documents in, raw tables out: scanning, validation, per-feed parsing, sinks."""
