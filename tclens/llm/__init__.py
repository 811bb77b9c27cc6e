"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, tokens and scores.

Each module holds one operator over DataFrames and a job ``(spark, data_dir)``
that applies it to the whole ``documents`` (or ``embeddings``) table.
"""
