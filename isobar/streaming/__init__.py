"""Micro-batch ingest of the broker stream and the streaming monitors."""
