"""Preparing text for language-model training: what to remove, what to keep,
and how to mix what is left.

Each module holds one operator that takes DataFrames and works on whole
texts; :mod:`playlake.llm.queries` applies them to the named tables.
"""
