"""Classifiers and word embedding training. All state that scales with the data stays in Spark DataFrames."""
