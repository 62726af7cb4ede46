"""Text preprocessing for language-model training: filtering, deduplication, tokenising and packing.

Operators take and return DataFrames; ``queries`` applies each to a directory of tables. Documents
have an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.
"""
