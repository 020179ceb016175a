"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a
``report`` function of ``(spark, base_folder)`` that applies it to the corpus tables.
"""
