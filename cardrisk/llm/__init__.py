"""Preparing text and embedding corpora for language-model training.

Duplicate and secret search, toxicity and likelihood scoring, source mixing,
packing and exact nearest neighbours.  ``cardrisk.llm.jobs`` applies each of
them to a folder of tables.
"""
