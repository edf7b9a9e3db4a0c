"""Preparing text corpora for language-model training: quality scores,
duplicate removal, HTML extraction, licence scans, source mixing, tokens."""
