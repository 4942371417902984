"""Structured Streaming jobs with checkpointed, restartable state tables."""
