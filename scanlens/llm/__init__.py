"""Preparation of text corpora for language-model training.

Each module holds one operator that works on any DataFrame with an id and a
text column, and a job that applies it to the ``documents`` table of a folder.
Nothing else in the library imports this package.
"""
