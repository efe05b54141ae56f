"""Preparation of text corpora for language-model training.

Each module holds one operator on a DataFrame of texts; ``jobs`` applies them to
the tables of a data folder. The folder of public tokenizer files is always an
argument, which defaults to the environment variable TOKENIZER_DIR.
"""
