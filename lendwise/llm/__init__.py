"""Operators for preparing language-model training text, and one job for each of them."""
