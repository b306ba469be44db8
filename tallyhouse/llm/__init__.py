"""Corpus preparation for language model training: filtering, deduplication, decontamination and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, an operator
preserves all input rows and columns and adds its results as one struct column, named by ``output``. An input column
with that name is overwritten; no other column names can collide. Null text is treated as empty.
"""
