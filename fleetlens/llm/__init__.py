"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
``*_from(spark, root)`` job that runs it over a whole exported table.  Nothing
outside this package imports it.
"""
