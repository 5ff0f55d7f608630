"""Operators that turn a web crawl into training data: filtering, deduplication, search, mixing and tokenization.

Nothing else in the library depends on this package. ``queries`` applies each operator to a directory of tables.
"""
