"""Similarity search and near-duplicate detection for embedding vectors."""
