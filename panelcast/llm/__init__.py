"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (`doc_id`, `text`):
cleaning, deduplication, classification, secret scans, tokenization, packing
and storage of token ids. `queries` applies each to a whole folder of tables.
"""
