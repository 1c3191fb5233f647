"""Incremental ingestion and streaming reports over landing lines (Structured Streaming)."""
