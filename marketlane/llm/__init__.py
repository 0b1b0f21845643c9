"""Operators that prepare text corpora for training language models.

Each module holds one operator (``DataFrame -> DataFrame``) and, at its end,
the job ``(spark, root) -> DataFrame`` that applies it to a folder of tables.
"""
