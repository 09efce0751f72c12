"""Preparing text corpora for language-model training: cleaning, matching, mixing, encoding."""
