"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface, and a query
``(spark, base_dir) -> DataFrame`` that applies it to a whole input table.
"""
