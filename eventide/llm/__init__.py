"""Preparation of text corpora for language-model training.

Each module holds one operator that works on DataFrames with columns of any
name; :mod:`eventide.llm.queries` applies them to the corpus tables.
"""
