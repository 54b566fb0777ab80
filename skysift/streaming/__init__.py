"""Incremental jobs: Structured Streaming reads, idempotent upserting sinks."""
