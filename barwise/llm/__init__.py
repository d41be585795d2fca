"""Preparation of text corpora for training language models: filters, deduplication, decontamination and packing.

Every operator takes and returns DataFrames. Documents are rows with ``doc_id`` and ``text``; other columns pass
through untouched. A NULL text counts as empty everywhere. Names that begin with an underscore are reserved for columns that
exist only while an operator runs.
"""
