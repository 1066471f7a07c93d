"""Preparation of text corpora for training language models.

Token counts, byte-pair encoding, packing and record files; secret scans,
toxicity and quality decisions; near-duplicate detection for texts and
embedding vectors. Every operator takes a DataFrame and returns one; the
functions in ``jobs`` apply them to the stored tables of a folder.
"""
