"""Preparing training data: deduplication, filtering, personal data, packing and web archives.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Text is always processed whole.
"""
