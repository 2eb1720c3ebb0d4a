"""Operators that prepare language-model training data: filtering, deduplication, mixing, tokens."""
