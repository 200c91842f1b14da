"""Preparing text corpora for language-model training: filters, duplicate search, mixing, sharding, tokens.

Each module holds one operator over a table of documents (`doc_id`, `text`, `lang`, `source`, `n_chars`) with its own
parameters and outputs, and one query of the form `query(spark, data_dir) -> DataFrame` that applies it to a whole table.
"""
