"""Text corpus preprocessing for language model training.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing
outside this package depends on it.
"""
