"""Operators that prepare a text corpus and its embeddings for language-model training.

Nothing else in the library depends on this package. See ``README.md`` in this directory for documentation.
"""
