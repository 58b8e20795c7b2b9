"""Prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Every operator processes texts in full, treats
null text as empty, returns an empty result for an empty DataFrame, and is unaffected by extra
columns, regardless of their names.
"""
