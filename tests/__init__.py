"""Tests for the tablesync library."""
