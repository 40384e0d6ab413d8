"""Incremental loads driven by Structured Streaming (file sources, foreachBatch, checkpoints)."""
