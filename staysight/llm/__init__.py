"""Preparation of text corpora for language-model training.

Each module holds one operator on plain DataFrames, plus a function of
``(spark, data_dir)`` that applies it to the tables of a corpus folder.
"""
