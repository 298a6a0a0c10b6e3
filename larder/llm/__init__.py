"""Preparation of text for training language models, as Spark jobs.

Each module holds one operator over a table of documents, vectors or web pages:
quality classification, near-duplicate joins, repeated passages, vector
near-duplicates, repeated lines, source mixing, language-model scores, main text
of web pages, top-k vector search and token encoding. ``queries`` applies them to
a folder of tables.
"""
