"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own interface and a job over a folder of tables
(``job(spark, data_dir)``) that applies it to the whole ``documents``, ``embeddings`` or
``pages`` table.
"""
