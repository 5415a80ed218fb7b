"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents and the job that applies
it to the ``documents`` table of a folder. Nothing else in the library imports
this subpackage.
"""
