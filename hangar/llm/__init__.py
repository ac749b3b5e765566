"""Training-data preparation for language models.

Each module is one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or of chat messages; ``jobs`` runs them
over a folder of tables. Words are runs of bytes other than the six ASCII
white-space characters; a null text counts as an empty one.
"""
