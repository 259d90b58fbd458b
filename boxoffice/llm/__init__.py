"""Jobs that prepare text corpora, web pages and embeddings for training language models.

Each module holds one operator on DataFrames; ``jobs`` reads the tables of a folder and runs the
operators on them with their production settings.
"""
