"""Operators that turn crawled pages and documents into training data for language models.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Extra columns may have any name: an operator
either drops them or passes them through, in which case any column it adds overwrites an existing column of the
same name. Nothing else in the library depends on this package.
"""
