"""Structured Streaming: page ingestion, running counts, drift and download health."""
