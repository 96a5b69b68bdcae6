"""Operators that prepare text for training language models.

Every module holds one operator with its own general interface, and a job
`(spark, tables_dir) -> DataFrame` that applies it to the whole `documents`
(or `embeddings`) table. Helpers shared by the operators are in `rows`.
"""
