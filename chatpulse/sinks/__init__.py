"""Idempotent table sinks and writers to brokers and key-value stores."""
