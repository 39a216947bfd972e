"""Operators that prepare text corpora, vectors and chat logs for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own general interface. ``queries`` applies them to the stored tables.
Nothing outside this package imports it.
"""
