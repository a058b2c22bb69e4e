"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them, with production settings, to the tables ``documents``, ``pages``,
``benchmark`` and ``labels``. Nothing else in the library depends on this
subpackage.
"""
