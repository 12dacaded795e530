"""Readers and writers for corpora, word vectors, predictions and reports."""
