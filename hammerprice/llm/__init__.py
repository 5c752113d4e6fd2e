"""Operators that prepare and clean text corpora for training language models.

Each module holds one operator over DataFrames of documents, vectors or web
pages; ``jobs`` applies them to the tables of a folder. Nothing else in the
library imports this package.
"""
