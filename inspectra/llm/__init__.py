"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the
landed tables with production parameters.
"""
