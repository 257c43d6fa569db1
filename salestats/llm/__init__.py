"""Operators that turn a document collection into language-model training data.

Each module holds one operator with its own interface, and the job that applies
it to the ``documents`` table under a base folder.
"""
