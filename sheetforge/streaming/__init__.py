"""Structured Streaming jobs that consume deliveries as they arrive."""
