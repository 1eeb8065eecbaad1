"""URL filtering with explicit rules and a tree of path templates, using only built-in functions.

Each host's paths form a prefix tree, which is generalised top-down. Numbers and long hex ids are
normalised to ``{n}`` and ``{id}``. At each node, branches with low support, or with a bad-label
rate close to the node's median, are merged into ``*`` along with their subtrees. A template is
blocked if its purity (smoothed bad-label rate) reaches a threshold. URLs are matched to templates
by traversing the tree, so URLs absent from the training examples can match too.

URLs are first aggregated into counts per normalised path (``shape``), and every step is an
aggregation or a join, so a heavily skewed host is never loaded into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnotnull,
    lit,
    percentile,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tablesync.llm.text import ascii_lower
from tablesync.operators.joins import join_null_safe
from tablesync.sources.folders import materialize, materialize_measured

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"\b(?=[a-fA-F]*+[0-9])(?=[0-9]*+[a-fA-F-])[0-9a-fA-F]{8}[0-9a-fA-F-]*+\b"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A branch with fewer than ``min_support`` URLs is merged into the wildcard. Other branches are
    merged if their bad-label rate is within ``tolerance`` or ``z`` standard errors of the node's
    median. The segment at ``max_depth`` holds the remainder of the path. A template's purity is
    smoothed towards its host's with a pseudo-count of ``smoothing``, and the template is blocked
    if its purity is at least ``reject_from``.
    """

    min_support: int = 5
    tolerance: float = 0.1
    z: float = 2.58
    max_depth: int = 6
    smoothing: float = 2.0
    reject_from: float = 0.8


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first ``://``; empty if there is none."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment; empty if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def _normalize_path(path: Column, max_depth: int) -> Column:
    """Split a path into at most ``max_depth`` segments, with placeholders for ids and numbers."""
    masked = regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return array_remove(split(btrim(masked, lit("/")), "/+", max_depth), "")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _extend_templates(shapes: DataFrame, literals: DataFrame, depth: int) -> DataFrame:
    """Append each shape's segment at ``depth``, or the wildcard, to its ``template``.

    ``literals`` lists the ``segment`` values to keep as literal branches, per host and template.
    """
    shapes = shapes.withColumn("segment", get("shape", depth))
    literal_branches = literals.withColumn("literal", col("segment"))
    joined = join_null_safe(
        shapes, literal_branches, ["host", "template", "segment"], "left"
    )
    next_segment = when(isnotnull("segment"), coalesce("literal", lit(WILDCARD)))
    template = concat_ws("/", "template", next_segment)
    return joined.withColumn("template", template).drop("segment", "literal")


def _find_distinctive_branches(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Find the frequent branches at ``depth`` whose bad-label rate differs from the node median."""
    node_keys = ["host", "template"]
    shapes = shapes.withColumn("segment", get("shape", depth))
    branches = _sum_counts(shapes.filter(isnotnull("segment")), *node_keys, "segment")
    bad_rate = try_divide("bad", "labelled")
    # Median weighted by label count. Rounding limits the aggregate to 101 values per node.
    median = percentile(F.round(bad_rate, 2), 0.5, col("labelled")).alias("typical")
    frequent = branches.filter(col("urls") >= settings.min_support)
    joined = join_null_safe(
        frequent, branches.groupBy(*node_keys).agg(median), node_keys, "inner"
    )

    mean_rate = (bad_rate + col("typical")) / 2
    std_error = sqrt(try_divide(mean_rate * (1 - mean_rate), "labelled"))
    max_deviation = greatest(lit(settings.tolerance), settings.z * std_error)
    is_similar = F.abs(bad_rate - col("typical")) <= max_deviation
    return joined.filter(~coalesce(is_similar, lit(False))).select(
        *node_keys, "segment"
    )


def learn_templates(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn path templates, returning ``host``, ``template``, ``urls`` (a count) and ``purity``.

    ``examples`` has a ``url`` and a boolean ``bad``, null where the label is unknown. Unlabelled
    URLs also affect the tree: a frequent branch without labels keeps its own template. A host
    without labels has purity 0. Duplicate rows are counted separately.
    """
    url_counts = examples.select(
        url_host("url").alias("host"),
        _normalize_path(url_path("url"), settings.max_depth).alias("shape"),
        lit(1).alias("urls"),
        isnotnull("bad").cast("int").alias("labelled"),
        zeroifnull(col("bad").cast("int")).alias("bad"),
    )
    roots = _sum_counts(url_counts, "host", "shape").withColumn("template", lit(""))
    shapes, max_segments = materialize_measured(roots, F.max(size("shape")))
    for depth in range(max_segments or 0):
        shapes = materialize(
            _extend_templates(
                shapes, _find_distinctive_branches(shapes, depth, settings), depth
            )
        )

    denominator = col("labelled") + settings.smoothing
    priors = _sum_counts(shapes, "host").select(
        "host", (col("bad") / denominator).alias("prior")
    )
    purity = ((col("bad") + settings.smoothing * col("prior")) / denominator).alias(
        "purity"
    )
    templates = join_null_safe(
        _sum_counts(shapes, "host", "template"), priors, ["host"], "inner"
    )
    return materialize(templates.select("host", "template", "urls", purity))


def _get_literal_branches(
    templates: DataFrame, depth: int, max_depth: int
) -> DataFrame:
    """Return the distinct non-wildcard segments at ``depth``, with host and parent template."""
    segments = split("template", "/", max_depth + 1)
    parent = array_join(F.slice(segments, 1, depth + 1), "/").alias("template")
    branches = templates.select(
        "host", parent, get(segments, depth + 1).alias("segment")
    )
    return branches.filter(col("segment") != WILDCARD).distinct()


def _match_templates(
    pages: DataFrame, templates: DataFrame, max_depth: int
) -> DataFrame:
    """Match each distinct ``host`` and ``shape`` to its ``template`` and purity."""
    roots = pages.select("host", "shape").distinct().withColumn("template", lit(""))
    shapes, max_segments = materialize_measured(roots, F.max(size("shape")))
    for depth in range(max_segments or 0):
        shapes = _extend_templates(
            shapes, _get_literal_branches(templates, depth, max_depth), depth
        )
    return join_null_safe(shapes, templates, ["host", "template"], "inner")


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule; ties go to the first."""
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    templates: DataFrame,
    settings: TreeSettings = TreeSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns the page id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The longest matching rule takes precedence over ``templates``, which must come from
    :func:`learn_templates` with the same settings. A URL that matches neither has a null template
    and is allowed. A URL that is null or has no ``://`` has an empty host and path. Paths are never
    truncated. Duplicate rows and null ids are preserved, empty input gives empty output, and other
    columns are ignored.
    """
    parsed = pages.select(
        col(id_col).alias("id"),
        url_host(url_col).alias("host"),
        url_path(url_col).alias("path"),
    )
    normalized = parsed.withColumns(
        {
            "shape": _normalize_path(col("path"), settings.max_depth),
            "rule": _match_longest_rule(rules, col("host"), col("path")),
        }
    )
    template_verdict = when(col("purity") >= settings.reject_from, BLOCK).otherwise(
        ALLOW
    )
    matched_templates = _match_templates(normalized, templates, settings.max_depth)
    return normalized.join(matched_templates, ["host", "shape"], "left").select(
        col("id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
