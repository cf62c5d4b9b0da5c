"""Structured Streaming versions of the checks, for feeds that arrive file by file."""
