"""Preparing text corpora for language models.

Each module holds one operator on tables of documents; `jobs` applies them to
the landed `documents` table, and `corpus_pipeline` chains five of them.
"""
