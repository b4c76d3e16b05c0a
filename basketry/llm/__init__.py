"""Operators for preparing text corpora to train language models.

Each module holds one operator with a general interface; ``queries`` binds
them to a folder of Parquet tables. Nothing outside this package imports it.
"""
