"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames. ``queries`` applies them to the
tables of a data folder, and ``corpus_pipeline`` chains some of them.
"""
