"""Structured Streaming jobs: per-user state, checkpointed restarts, sinks."""
