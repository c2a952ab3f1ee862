"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames: repeated passages and strings, benchmark
leaks, toxicity, page text, repeated line chunks, token files, source mixing and
comparison, filter audits, chat prefix trees, exact vector search and near duplicates.
"""
