"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator over a table of documents (or vectors, or web
pages); :mod:`cashladder.llm.jobs` applies them to whole tables.  Nothing
outside this subpackage depends on it.
"""
