"""Operators that turn a crawled corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise, words are
delimited by ASCII whitespace, null text is treated as empty, null IDs sort last, and all other
columns are ignored regardless of name.
"""
