"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Other columns,
regardless of name, are ignored by reports and passed through unchanged by filters. Empty input
produces empty output. Each operator documents how it handles nulls, duplicate rows and ties.
"""
