"""Preparation of text corpora for training language models: deduplication, filtering, scanning, mixing and packing."""
