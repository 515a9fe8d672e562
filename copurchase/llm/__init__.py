"""Operators that prepare text and vectors for training language models.

Every operator takes a DataFrame of documents (or vectors) of any size and
returns one; the work runs in Spark tasks over bounded blocks of rows.
``queries`` applies each operator to a folder of tables.
"""
