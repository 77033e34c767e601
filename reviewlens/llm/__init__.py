"""Corpus preparation for language-model training data: deduplication, scoring, filtering, mixing, sharding."""
