"""Preparation of language-model training data: extraction, filtering, deduplication and tokenisation."""
