"""Corpus preparation for language-model training: deduplication, extraction, tokenising, mixing and filtering."""
