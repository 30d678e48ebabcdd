"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames and, at its end, the query that
applies it to the tables ``documents``, ``embeddings`` or ``conversations``
of a folder.
"""
