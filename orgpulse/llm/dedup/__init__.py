"""Detect near-duplicate documents and passages that repeat across documents."""
