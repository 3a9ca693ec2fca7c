"""Structured Streaming forms of the warehouse and alerting jobs."""
