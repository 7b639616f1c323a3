"""Preparing text corpora for training language models: filtering, deduplication, tokens, packing, search."""
