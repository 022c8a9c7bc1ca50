"""Operators that prepare text corpora for training language models.

Each module holds one operator over ``documents`` (doc_id, text, source, ...)
or ``pages`` (page_id, url, html) and the job that applies it to a whole table.
Words are runs of characters other than ASCII white space throughout.
"""
