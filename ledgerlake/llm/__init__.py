"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames, works on whole texts and whole
tables, and keeps its work partitioned: nothing here gathers the corpus on the
driver or a group of unbounded size in one task.
"""
