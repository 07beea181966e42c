"""Operators for preparing language-model training text.

Each module holds one operator on a table of documents or web pages, plus a
job function ``(spark, root)`` that applies it to the landed tables.  Nothing
outside this package depends on it.
"""
