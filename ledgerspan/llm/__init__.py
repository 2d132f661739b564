"""Preparing training text for language models: cleaning, deduplication, scoring and mixing.

Each module holds one operation over a table of documents (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) or web pages; ``jobs`` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
