"""Approximate and exact maximum inner product search over embeddings."""
