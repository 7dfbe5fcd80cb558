"""Structured Streaming jobs. Each job is checkpointed and writes replayed batches idempotently."""
