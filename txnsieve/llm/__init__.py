"""Corpus preprocessing for language model training: extraction, filtering, deduplication and packing.

Each module implements one DataFrame operator, and `queries` applies them to the tables in a data
directory. Nothing else in the library depends on this package.
"""
