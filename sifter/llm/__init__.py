"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes DataFrames and parameters, and the
job that applies it to a store folder's ``documents`` table.
"""
