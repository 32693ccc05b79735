"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with `doc_id` and `text`. Nothing else in the library imports this package.
"""
