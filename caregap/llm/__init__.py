"""Operators that prepare text corpora for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Either may
be null or duplicated, so the two form a composite key. Other columns never affect the result. When
an operator passes them through, its output columns overwrite input columns of the same name.
"""
