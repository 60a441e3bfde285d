"""Structured Streaming jobs. Each keeps its tables and checkpoint in one directory and can be stopped at any time."""
