"""Synthetic documents and vectors, and pure-Python reference implementations shared by tests."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"

LONG_TEXT = " ".join(f"Word{i % 977} é{i % 31}" for i in range(40_000))

# Nulls in every column, blank and very long texts, unusual whitespace, and duplicate rows and IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", ""),
    (9004, "One", "é"),
    (9005, "ÉCOLE\u00a0Straße \u212a İ 😀\x1cx\x85y\x00z  end\n", "a"),
    (9006, LONG_TEXT, "b"),
    (9007, "the very same row", "b"),
    (9007, "the very same row", "b"),
    (9007, "the same id with another text", None),
    (None, "a row without any id", "a"),
    (-5, "THE very\nsame   row", "b"),
]

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "row",
    "key",
    "size",
    "score",
    "words",
    "serial",
    "vector",
    "host",
    "a.b",
]


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def create_vectors_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))


def capture_row_counts(monkeypatch, target_class, method_name):
    """Patch a method and return a list that collects the row count of each DataFrame it returns."""
    counts = []
    original_method = getattr(target_class, method_name)

    def method_spy(*args, **kwargs):
        result_df = original_method(*args, **kwargs)
        counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(target_class, method_name, method_spy)
    return counts


def generate_text(rng: random.Random, num_words, vocab_size=300):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def groups(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def min_non_null(ids):
    return min((value for value in ids if value is not None), default=None)
