"""Preparing text, vectors and conversations for training language models at scale.

Each module holds one operator over DataFrames and, at its end, the named job that reads its
table from a folder and applies the operator to all of it.
"""
