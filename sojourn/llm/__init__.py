"""Prepare text corpora for language-model training: extraction, filtering, deduplication and encoding.

Operators take DataFrames with ``doc_id`` and ``text`` columns unless documented otherwise. Extra columns never
affect the result, regardless of their names. Nothing else in sojourn depends on this package.
"""
