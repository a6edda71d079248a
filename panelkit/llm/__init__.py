"""Operators for preparing language-model training data: dedup, filtering, extraction, packing."""
