"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents: tokenizing, secret
detection, deduplication, decontamination, quality and toxicity filters,
token storage and sharding.  ``kiln.llm.jobs`` applies them to the tables of
an input folder.

Rules that hold for every operator:

* A NULL text counts as an empty text, and a NULL id is an id like any other.
* Only the id, text and other named columns are read.  Further columns are
  ignored, whatever their names.
* An empty table gives an empty result with the same columns.
"""
