"""Operators that turn crawled pages and documents into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` and a ``text``. The rest of the library doesn't
depend on this package.
"""
