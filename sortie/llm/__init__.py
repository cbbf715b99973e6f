"""Corpus preparation for language-model training: deduplication, filtering,
decontamination, scoring, tokenization, packing and chat formatting."""
