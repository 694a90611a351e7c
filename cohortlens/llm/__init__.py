"""Preparing clinical notes and other text corpora for language-model training.

Each module holds one operator on Spark DataFrames; ``jobs`` applies them to a folder of tables.
"""
