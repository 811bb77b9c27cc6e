"""Structured Streaming ingest of upload lines with restart-safe outputs."""
