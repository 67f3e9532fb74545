"""Operators that prepare text for training language models. See ``README.md`` in this folder.

Unless documented otherwise, ``docs`` is a DataFrame with an integer ``doc_id`` column and a
``text`` column. Nothing else in the library depends on this package.
"""
