"""Queue publishing and incremental Structured Streaming jobs."""
