"""Operators that prepare text, pages and embeddings as training data for language models."""
