"""Structured Streaming pipelines. Keys never expire and late rows are never dropped, so no watermarks are used."""
