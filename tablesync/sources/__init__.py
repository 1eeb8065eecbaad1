"""Readers and writers for input tables, stored tables, databases, feeds and item dumps."""
