"""Text corpus preparation for language model training: cleaning, deduplication, scoring, packing.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. This subpackage
uses the library's shared helpers, and nothing else in the library depends on it.
"""
