"""Operators that turn a text corpus into training data, and the queries that apply them."""
