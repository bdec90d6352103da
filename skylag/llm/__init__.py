"""Preparing text corpora for training language models: cleaning, deduplication,
classification, decontamination, formatting and packing of documents."""
