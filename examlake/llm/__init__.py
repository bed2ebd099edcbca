"""Preparation of text, embeddings and web pages for training language models.

Every module holds one operator that takes and returns DataFrames, and a named
query that applies it to a folder of tables. Nothing outside this package
imports it.
"""
