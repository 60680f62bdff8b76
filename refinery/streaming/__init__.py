"""Structured Streaming jobs that maintain silver and current-ratings tables."""
