"""Operators that prepare text and embeddings for training language models.

Each operator reads only the specified columns and has a fixed output schema, so other input columns
never cause name collisions. Operators that filter or repeat documents preserve the input columns.
Texts are never truncated, and empty input produces empty output.
Nothing else in the library imports this package.
"""
