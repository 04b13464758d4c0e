"""Structured Streaming jobs that ingest trip files from a landing directory."""
