"""Preparing text corpora for language-model training: duplicates, shards, contamination, privacy,
toxicity, language and tokens.

Every operator takes a table of texts with the columns ``doc_id`` and ``text``; other columns are
never read unless an operator's docstring names them. ``cohortspark.llm.queries`` holds ready-to-run
jobs over a folder of tables.
"""
