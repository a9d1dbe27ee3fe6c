"""Preparation of text corpora for training: token counts, packing, filters and de-duplication."""
