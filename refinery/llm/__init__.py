"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
tables stored as Parquet.
"""
