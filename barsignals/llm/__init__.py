"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. `queries` applies each operator to a data directory.
"""
