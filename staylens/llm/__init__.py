"""Preparing text for language-model training: filtering, deduplication, mixing, tokens, search.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
its own parameters; :mod:`staylens.llm.jobs` applies them to whole tables.
"""
