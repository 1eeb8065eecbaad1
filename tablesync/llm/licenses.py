"""License notice detection with an exact set-similarity join, using only built-in Spark functions.

Each text is split into overlapping blocks of words, so any span up to the length of the longest
template falls within a single block, regardless of line wrapping. A block matches a template if it
contains enough of the template's distinct words.

Words are sorted by corpus frequency, rarest first. If a block and a template must share r words,
their rarest shared word is followed by at least r - 1 more in both. The join therefore uses only
prefixes (prefix filter), skips blocks with fewer than r words (length filter), and drops candidates
with too few words left after the join token (positional filter). Remaining candidates are verified.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_min,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tablesync.functions.values import all_of
from tablesync.llm.text import ascii_lower, words
from tablesync.sources.folders import materialize

# Matches a run of ASCII letters, digits or non-ASCII characters in lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseTemplate(NamedTuple):
    """Reference text for a notice. A passage keeps only its best match within each ``family``."""

    label: str
    family: str
    text: str


# Exact-match phrases and the labels they map to.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard short notices and opening lines of common licenses.
TEMPLATES = (
    LicenseTemplate(
        "apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate("mit", "mit", "Licensed under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("gpl-2.0", "gnu", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "gnu", "GNU General Public License, version 3"),
    LicenseTemplate("gpl", "gnu", "GNU General Public License"),
    LicenseTemplate("lgpl", "gnu", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "gnu", "GNU Affero General Public License"),
    LicenseTemplate("cc-by", "cc", "Licensed under CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "cc", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate("cc-by-nc", "cc", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate("cc-by-nd", "cc", "Licensed under CC BY-ND 4.0"),
    LicenseTemplate(
        "cc-by", "cc", "licensed under a Creative Commons Attribution License"
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PHRASE_LIST_TYPE = "array<struct<label: string, word: bigint>>"
_INDEX_SCHEMA = "token int, place int, required int, template array<int>, label string, family string"


def split_words(text: str) -> list[str]:
    """Tokenize a template or phrase using the same rules as the document scan."""
    return re.findall(WORD_PATTERN, text.translate(_ASCII_LOWER_TABLE))


def _build_vocabulary(templates: Sequence[LicenseTemplate]) -> list[str]:
    return sorted(
        {word for template in templates for word in split_words(template.text)}
    )


def _compute_stride(templates: Sequence[LicenseTemplate]) -> int:
    """Return the number of words between consecutive block starts. A block spans two strides."""
    return max([1, *(len(split_words(template.text)) for template in templates)])


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")


def _find_phrase_positions(text_words: Column, phrase: Sequence[str]) -> Column:
    """Return the zero-based start position of each exact occurrence of a phrase."""

    def match_at(_: Column, pos: Column) -> Column:
        word_matches = [
            get(text_words, pos + i) == word for i, word in enumerate(phrase)
        ]
        return when(all_of(word_matches), pos)

    has_all_words = all_of(array_contains(text_words, word) for word in phrase)
    return when(
        has_all_words, array_compact(transform(text_words, match_at))
    ).otherwise(array())


def _split_into_strips(
    text_words: Column, vocabulary: Sequence[str], stride: int
) -> Column:
    """Split a text into strips of ``stride`` words, keeping only words found in a template."""

    def extract_strip(start: Column) -> Column:
        return F.filter(
            F.slice(text_words, start, stride), lambda word: word.isin(*vocabulary)
        )

    starts = sequence(lit(1), greatest(size(text_words), lit(1)), lit(stride))
    return transform(starts, extract_strip)


def _scan_texts(
    texts_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    phrases: Mapping[str, str],
) -> DataFrame:
    """Scan (id, text) rows once and materialize their word counts, ``phrases`` and ``strips``."""
    tokenized_df = texts_df.toDF("id", "text").select(
        "id", words(ascii_lower("text"), WORD_PATTERN).alias("words")
    )

    def find_occurrences(phrase: str, label: str) -> Column:
        positions = _find_phrase_positions(col("words"), split_words(phrase))
        return transform(positions, lambda pos: struct(lit(label), pos)).cast(
            _PHRASE_LIST_TYPE
        )

    phrase_matches = [
        array().cast(_PHRASE_LIST_TYPE),
        *(find_occurrences(*pair) for pair in phrases.items()),
    ]
    return materialize(
        tokenized_df.select(
            monotonically_increasing_id().alias("serial"),
            "id",
            size("words").cast("long").alias("n_words"),
            concat(*phrase_matches).alias("phrases"),
            _split_into_strips(
                col("words"), _build_vocabulary(templates), _compute_stride(templates)
            ).alias("strips"),
        )
    )


def _sort_by_frequency(scanned_df: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency."""
    words_df = scanned_df.select(explode(flatten("strips")).alias("word"))
    counts = dict(words_df.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    templates: Sequence[LicenseTemplate], order: list[str], threshold: float
) -> list[dict]:
    """Build one index entry per word in each template's prefix, encoding words as 1-based ranks."""
    rank_by_word = {word: rank for rank, word in enumerate(order, 1)}
    entries = []
    for label, family, text in templates:
        tokens = sorted({rank_by_word[word] for word in split_words(text)})
        required_overlap = math.ceil(threshold * len(tokens) - 1e-9)
        template_fields = {
            "required": required_overlap,
            "template": tokens,
            "label": label,
            "family": family,
        }
        prefix = tokens[: len(tokens) - required_overlap + 1]
        entries += [
            {"token": token, "place": pos, **template_fields}
            for pos, token in enumerate(prefix)
        ]
    return entries


def _find_matching_blocks(
    scanned_df: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return one row per matching (block, template) pair, with the template's ``containment``.

    A block is identified by its document and its first ``strip``.
    """
    order = _sort_by_frequency(scanned_df, _build_vocabulary(templates))
    entries = _build_prefix_index(templates, order, threshold)
    entries_array = from_json(
        lit(json.dumps(entries)), f"array<struct<{_INDEX_SCHEMA}>>"
    )
    index_df = scanned_df.sparkSession.range(1, numPartitions=1).select(
        inline(entries_array)
    )
    min_overlap = min((entry["required"] for entry in entries), default=1)

    def union_with_next(strip: Column, pos: Column) -> Column:
        return array_union(strip, coalesce(get("strips", pos + 1), array()))

    doc_cols = ["serial", "id", "n_words"]
    exploded_blocks = posexplode(transform("strips", union_with_next)).alias(
        "strip", "words"
    )
    blocks_df = scanned_df.select(*doc_cols, exploded_blocks)
    prefix_words = sorted({order[entry["token"] - 1] for entry in entries})
    blocks_df = blocks_df.filter(size("words") >= min_overlap)
    blocks_df = blocks_df.filter(exists("words", lambda word: word.isin(*prefix_words)))
    sorted_vocab = lit(order).cast("array<string>")
    ranks = transform(
        "words", lambda word: array_position(sorted_vocab, word).cast("int")
    )
    blocks_df = blocks_df.select(*doc_cols, "strip", sort_array(ranks).alias("block"))

    prefix = F.slice("block", 1, size("block") - min_overlap + 1)
    probes_df = blocks_df.select("*", posexplode(prefix).alias("block_place", "token"))
    required_overlap = col("required")
    shared_tokens = array_intersect("template", "block")
    max_overlap = least(
        size("block") - col("block_place"), size("template") - col("place")
    )
    return (
        probes_df.join(broadcast(index_df), "token")
        .filter((size("block") >= required_overlap) & (max_overlap >= required_overlap))
        # A pair can join on several tokens; deduplicate by keeping only the rarest shared token.
        .filter(
            (size(shared_tokens) >= required_overlap)
            & (array_min(shared_tokens) == col("token"))
        )
        .withColumn("containment", size(shared_tokens) / size("template"))
    )


def _select_best_per_family(matches_df: DataFrame) -> DataFrame:
    """Aggregate matches into a ``notices`` list per document, bounded by the number of templates.

    A match is dropped only if its family has a higher-scoring match in the same or an overlapping
    block. An overlapping block may contain all of a notice that this block truncates.
    """
    overlap_window = (
        Window.partitionBy("serial", "family").orderBy("strip").rangeBetween(-1, 1)
    )
    with_best_df = matches_df.withColumn(
        "best", F.max("containment").over(overlap_window)
    )
    per_label_df = with_best_df.filter("containment = best").groupBy(
        "serial", "family", "label"
    )
    per_label_df = per_label_df.agg(F.max("containment").alias("containment"))
    notices = sort_array(collect_set(struct("label", "containment"))).alias("notices")
    return per_label_df.groupBy("serial").agg(notices)


def find_license_blocks(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Locate license notices, producing one row per matching (block, template) pair.

    Returns the id, the block's zero-based ``first_word`` and ``last_word``, and the template's
    ``label``, ``family`` and ``containment``. Blocks overlap by half, so a notice often appears in
    two. Edge cases are handled as in :func:`scan_licenses`; texts with no match produce no rows.
    """
    _check_threshold(threshold)
    scanned_df = _scan_texts(docs_df.select(id_col, text_col), templates, {})
    stride = _compute_stride(templates)
    first_word = col("strip").cast("long") * stride
    return _find_matching_blocks(scanned_df, templates, threshold).select(
        col("id").alias(id_col),
        first_word.alias("first_word"),
        (least(first_word + 2 * stride, "n_words") - 1).alias("last_word"),
        "label",
        "family",
        "containment",
    )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_words``, license ``phrases`` and ``notices``.

    ``phrases`` lists the ``label`` and start position (``word``) of each exact phrase match.
    ``notices`` lists the ``label`` and ``containment`` of templates whose containment in some block
    is at least ``threshold``. Among overlapping blocks, only the best matches per family are kept,
    including ties. Notices in separate parts of a text are all reported.

    Texts are scanned in full in a single pass and never shuffled. Null and empty texts produce zero
    words and empty lists. Duplicate rows and rows with null ids each produce an output row. Empty
    input produces empty output, and other columns are ignored.
    """
    _check_threshold(threshold)
    scanned_df = _scan_texts(docs_df.select(id_col, text_col), templates, phrases)
    matches_df = _find_matching_blocks(scanned_df, templates, threshold)
    labelled_df = scanned_df.join(_select_best_per_family(matches_df), "serial", "left")
    notices = coalesce("notices", array()).alias("notices")
    return labelled_df.select(col("id").alias(id_col), "n_words", "phrases", notices)
