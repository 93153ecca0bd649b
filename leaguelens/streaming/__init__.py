"""Structured Streaming jobs: landed topic folders in, checkpointed tables and message folders out."""
