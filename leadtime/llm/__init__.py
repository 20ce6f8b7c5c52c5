"""Operators that turn a corpus of documents into training data for language models.

Each operator reads an integer ``doc_id`` column and a ``text`` column. Other columns are ignored regardless of name.
"""
