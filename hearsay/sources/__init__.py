"""Data sources and sinks: schemas, word-list files, the raw feed and persistent tables."""
