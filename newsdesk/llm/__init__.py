"""Text corpus preprocessing for language model training.

The operators take and return DataFrames; ``jobs`` applies them to the tables in a data directory.
Operators that add columns overwrite input columns of the same name and preserve all others.
"""
