"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and one job
``(spark, data_dir)`` that applies it to the ``documents`` table. Nothing
outside this subpackage depends on it.
"""
