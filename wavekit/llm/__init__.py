"""Preparing text corpora for training: filters, de-duplication, search, mixing and packing."""
