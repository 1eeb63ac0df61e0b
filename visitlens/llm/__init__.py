"""Operators that prepare document collections for language-model training.

Each module holds one operator with its own general interface, and a function of
``(spark, data_dir)`` that applies it to a whole table of a folder.
"""
