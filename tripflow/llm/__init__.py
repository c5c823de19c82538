"""Preparing text for language-model training: tokens, cleaning, deduplication.

Every operator takes a DataFrame of documents (an id column and a text column,
by default ``doc_id`` and ``text``) or of vectors and returns a DataFrame.
Operators that report on documents return only their own columns, so further
input columns, whatever their names, do no harm; operators that clean documents
return the input's columns. A NULL text counts as empty everywhere.
"""
