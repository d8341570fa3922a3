"""Structured Streaming jobs: file streams in, checkpointed state, sinks out."""
