"""Corpus preparation for language-model training: near-duplicate removal, filtering, mixing, tokenizing, search."""
