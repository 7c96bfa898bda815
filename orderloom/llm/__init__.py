"""Prepare text corpora and their embeddings for language model training.

Document operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and
``embedding``. Other columns may have any name. Words are delimited by ASCII whitespace, and
null text is treated as an empty string.
"""
