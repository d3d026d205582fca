"""Operators for preparing text corpora: search, packing, tokens, extraction and deduplication."""
