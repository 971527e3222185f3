"""Structured Streaming jobs. Each is checkpointed and idempotent, so a replayed micro-batch is never counted twice."""
