"""Operators that turn raw documents, pages and vectors into training data.

Each module holds one operator with its own interface; :mod:`tidemark.llm.queries`
applies them to the shared text tables. Operators that run Python on the
executors need this package importable there (``--py-files`` or an install).
"""
