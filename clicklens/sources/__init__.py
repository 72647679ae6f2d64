"""Readers and writers: typed tables, raw text lines, ingest and sinks."""
