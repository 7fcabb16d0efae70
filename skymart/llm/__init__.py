"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, plus ``source`` where needed.
An operator that adds columns overwrites existing columns of the same name and preserves all others.
"""
