"""Batch jobs that write persistent outputs. Each job is safe to rerun."""
