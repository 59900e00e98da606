"""Preparing text corpora for language-model training.

Each module holds one operation on tables of documents, pages or conversations,
its ``(spark, data_dir)`` query and, where SQL can state the result, that SQL.
"""
