"""Operators that prepare text for training language models, on Spark DataFrames.

Each operator is a module with a general interface; :mod:`profileflow.llm.queries` applies
them to the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and ``embeddings``.
Nothing outside this subpackage imports it.
"""
