"""Operators that prepare text corpora for training language models.

Every module holds one operator as functions over DataFrames, plus a job of
``(spark, source_dir)`` that applies it to a whole table.
"""
