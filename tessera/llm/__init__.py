"""Operators that prepare text, pages, vectors and token files for training language models.

Each module holds one operator, which works on any DataFrame with the columns it names,
and next to it the report over the stored tables that applies it.
"""
