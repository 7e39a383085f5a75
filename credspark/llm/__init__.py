"""Operators for preparing text corpora: filtering, deduplication, search, packing, storage.

Each module holds one operator with its own general interface; ``jobs`` applies them to the
tables of a folder.
"""
