"""Preparation of text corpora for language-model training: scoring, cleaning, deduplication, mixing and sharding."""
