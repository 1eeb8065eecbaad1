"""Column expressions for splitting text into words."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# Matches a run of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array if the text is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)
