"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. ``jobs``
runs each operator on a directory of tables. Nothing else in the library depends on this package.
"""
