"""Preparing text corpora for training language models.

One module per operator: language-model scoring, quality classification,
near-duplicate search over vectors and fingerprints, exact and line-level
deduplication, token counting, license scans, mixing of sources, packing into
training sequences, main text of web pages, spelling variants and texts with a
middle to fill in. ``jobs`` applies each to the tables of a folder.
"""
