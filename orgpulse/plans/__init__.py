"""Batch jobs that build and maintain the stored tables. Each is safe to interrupt and rerun."""
