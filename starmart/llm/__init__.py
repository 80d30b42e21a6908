"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to the tables of a corpus folder.
"""
