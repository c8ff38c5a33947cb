"""Structured Streaming consumers of the record stream and of live log lines."""
