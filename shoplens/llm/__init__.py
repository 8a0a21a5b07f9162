"""Preparation of language-model training data: near-duplicate removal, web
archives, text extraction, quality and leak filters, packing and token files.

Each module holds one operator with its own interface; ``queries`` applies
them to a folder of tables.
"""
