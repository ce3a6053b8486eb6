"""Preparation of text corpora for training language models.

Operators over a table of documents (``doc_id``, ``text``, ``lang``,
``source`` and any further columns) or of vectors (``vec_id``, ``embedding``,
``label``), one module each, and in ``queries`` the jobs that run them over a
folder of tables.  Wherever an operator needs
documents, a null text counts as an empty one, further columns are carried or
ignored as its docstring says, and an empty table gives an empty result.
"""
