"""Operators that turn raw web text into training data: filtering, deduplication, mixing, formatting and search."""
