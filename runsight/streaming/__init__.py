"""Structured Streaming jobs over arriving query-log files."""
