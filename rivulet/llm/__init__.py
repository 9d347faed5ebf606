"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes a DataFrame of documents (or pages, or chat turns)
and column names, and a job of ``(spark, tables_folder)`` that runs it over a whole table.
Nothing outside this package imports it.
"""
