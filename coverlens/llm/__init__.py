"""Corpus preparation for language-model training: cleaning, de-duplication, mixing, formatting and packing."""
