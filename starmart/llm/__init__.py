"""Operators that prepare a text corpus for training language models.

They take DataFrames with conventional column names (``doc_id`` and ``text`` for documents) and
pass other columns through, except that an output column replaces an input column of the same name.
See README.md in this directory for an overview.
"""
