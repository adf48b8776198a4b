"""Operators that turn a crawled corpus into training data.

Each module holds one operator with a general interface and the ready-made job
``(spark, folder) -> DataFrame`` that applies it to a stored table. Nothing else
in the library imports this subpackage.
"""
