"""Corpus operators for preparing training text: cleaning, deduplication, encoding, packing and search."""
