"""Operators that turn raw text and conversations into training data.

Each module holds one operator with a general interface; `queries` applies
them to whole tables. Nothing outside this package imports it.
"""
