"""Preparation of text, vector, page and chat corpora for training language models."""
