"""Corpus jobs: preparing web-scale text for language-model training.

Every module holds one operator: a function over any DataFrame of texts, and
a thin job over the ``documents`` or ``pages`` table of a folder. Python code
runs inside Spark tasks on Arrow batches; nothing here keeps a whole table,
key or group in one process.
"""
