"""Schemas of the raw inputs, and readers for tables, streams and JSON lines."""
