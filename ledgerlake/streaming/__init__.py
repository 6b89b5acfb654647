"""Structured Streaming jobs: versioned ingest of arriving extracts, feed de-duplication and
windowed spend per account."""
