"""Operators that turn a raw text crawl into training data for language models.

Each module holds one operator with a general interface over DataFrames, and
a thin function of ``(spark, folder)`` that runs it over a dataset folder's
``documents`` or ``pages`` table.
"""
