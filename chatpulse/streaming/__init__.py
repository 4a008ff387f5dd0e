"""Structured Streaming sources, exact redelivery dedup and streaming jobs."""
