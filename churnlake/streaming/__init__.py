"""Structured Streaming jobs: file-arrival landing and staging, change-feed streams, per-batch state."""
