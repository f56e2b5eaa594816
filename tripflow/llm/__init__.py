"""Operators that turn raw text tables into language-model training data."""
