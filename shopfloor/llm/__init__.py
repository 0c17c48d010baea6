"""Preparing text corpora for language-model training: identify, de-duplicate,
filter, mix, count and encode documents."""
