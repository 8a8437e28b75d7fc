"""Preparation of text corpora for language-model training: fingerprints, tokens, filters, packing."""
