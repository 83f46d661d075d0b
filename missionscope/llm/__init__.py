"""Operators for preparing and checking language-model training text."""
