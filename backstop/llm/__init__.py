"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to the ``documents``, ``pages``, ``benchmark`` and
``labels`` tables of a source folder.
"""
