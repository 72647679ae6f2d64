"""Structured Streaming jobs over arriving clicks and click log files."""
