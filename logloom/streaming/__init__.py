"""Restartable Structured Streaming jobs. Each entry point returns its running query."""
