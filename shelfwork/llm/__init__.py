"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns. IDs may be null or
duplicated. Columns added by an operator overwrite input columns of the same name, and all other
columns pass through regardless of name. Texts are never truncated, and an empty input produces
an empty result with the usual schema.

Each operator's predefined query, a function of `(spark, data_dir)`, is at the end of its module.
Nothing else in the library imports this package.
"""
