"""Operators that turn raw text into training data: filtering, deduplication, scoring, packing.

Nothing else in the library imports this package.
"""
