"""Long-running services: Structured Streaming queries that can stop and resume at any time."""
