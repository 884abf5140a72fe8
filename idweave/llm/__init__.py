"""Preparation of language-model training data: cleaning, deduplication, encoding and scoring of documents."""
