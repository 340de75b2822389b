"""Operators for preparing text corpora: deduplication, decontamination, search, models, packing."""
