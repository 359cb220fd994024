"""Operators for preparing text corpora for language-model training.

Each module holds one operator.  Operators take columns or DataFrames and return columns or
DataFrames; ``playrank.llm.queries`` applies each of them to whole tables.
"""
