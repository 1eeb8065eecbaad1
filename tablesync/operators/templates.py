"""Template mining for free-text log messages.

Obviously variable values, such as numbers and IDs, are masked first. Other parameters, such as
names, are inferred from the data, based on the iterative partitioning approach of Makanju,
Zincir-Heywood and Milios (KDD 2009): a position is a parameter if otherwise identical messages have
many distinct tokens there. Messages are only grouped, never compared pairwise.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    md5,
    posexplode,
    regexp_replace,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from tablesync.functions import log_lines
from tablesync.functions.times import timestamp_literal
from tablesync.operators.joins import with_keys
from tablesync.operators.logs import parse_runtime_logs
from tablesync.sources.folders import materialize

WILDCARD = "<*>"

# Regexes for variable text and their placeholders, applied in order. Component names and stack
# frames are masked so that the same failure maps to one template wherever it was logged.
MASKS = (
    (r"\A\[\w+\](?= (?:\[\w+\]|\w+=))", "[<component>]"),
    (r'\n *File "[^"\n]*", line \d+, in \S+', ""),
    (r'\{".*\}', "<json>"),
    (r"\b[a-z][a-z0-9+]*+://\S*[^\s,]", "<url>"),
    (r"\b\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?Z?", "<time>"),
    (r"\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b|\b[0-9a-f]{12,}\b", "<id>"),
    (r"(?<![A-Za-z\d])\d++(?:\.\d++)*+", "<n>"),
    (r"\s+", " "),
)

# Tokens that identify the event type of a log line: tags and the error type.
EVENT_TYPE_PATTERN = r"\A(?:\[\w+\]\z|error_type=)"


def _mask_and_tokenize(text: Column) -> Column:
    for pattern, replacement in MASKS:
        text = regexp_replace(text, pattern, replacement)
    return split(trim(text), " ")


def _merge_templates(templates: DataFrame) -> DataFrame:
    return templates.groupBy("level", "words").agg(
        F.sum("events").alias("events"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example_event_id").alias("example_event_id"),
    )


def _mask_token(token: Column) -> Column:
    """Replace a token with the wildcard, preserving any ``name=`` prefix and trailing comma."""
    return regexp_replace(token, r"(?s)\A(\w+=)?.*?(,?)\z", f"$1{WILDCARD}$2")


def _generalize(templates: DataFrame, min_cardinality: int) -> DataFrame:
    """Mask each position where otherwise identical templates have enough distinct tokens."""
    # A template's signature is the XOR of its token hashes, so one more XOR removes a token.
    hashes = transform("words", lambda token, position: xxhash64(position, token))
    signature = aggregate(hashes, xxhash64("level"), lambda acc, x: acc.bitwiseXOR(x))
    hashed = templates.withColumn("signature", signature)
    tokens = hashed.select("signature", posexplode("words").alias("position", "word"))
    context_hash = col("signature").bitwiseXOR(xxhash64("position", "word"))
    tokens = tokens.filter(~col("word").rlike(EVENT_TYPE_PATTERN)).select(
        "signature",
        "position",
        xxhash64(context_hash, _mask_token(col("word"))).alias("context"),
    )
    variable_contexts = (
        tokens.groupBy("context").count().filter(col("count") >= min_cardinality)
    )
    # The collected set of positions is bounded by the template's token count.
    parameters = with_keys(tokens, variable_contexts, ["context"]).groupBy("signature")
    parameters = parameters.agg(collect_set("position").alias("parameters"))

    def mask_if_parameter(token: Column, position: Column) -> Column:
        return when(
            array_contains("parameters", position), _mask_token(token)
        ).otherwise(token)

    joined = hashed.join(parameters, "signature", "left")
    return _merge_templates(
        joined.withColumn("words", transform("words", mask_if_parameter))
    )


def mine_templates(
    logs: DataFrame,
    now: datetime,
    new_within: timedelta = timedelta(days=7),
    min_cardinality: int = 4,
    num_passes: int = 2,
) -> DataFrame:
    """Return one row per log level and template, counting each distinct record exactly once.

    ``is_failure`` flags error templates and ``is_new`` flags those first seen recently.
    A position becomes a parameter once it has ``min_cardinality`` distinct tokens. Each additional
    pass can find parameters that are only detectable after others have been masked.
    """
    parsed = parse_runtime_logs(logs.select("event_id", "ts", "message").distinct())
    message = col("message")
    logged_level = coalesce("level", "line_type")
    templates = _merge_templates(
        parsed.select(
            when(log_lines.is_error(message), "ERROR")
            .otherwise(logged_level)
            .alias("level"),
            _mask_and_tokenize(coalesce("text", "message")).alias("words"),
            lit(1).alias("events"),
            col("ts").alias("first_seen"),
            col("ts").alias("last_seen"),
            col("event_id").alias("example_event_id"),
        )
    )
    for _ in range(num_passes):
        templates = _generalize(materialize(templates), min_cardinality)
    template = array_join("words", " ")
    is_failure = (col("level") == "ERROR") | template.startswith("ERROR ")
    return templates.select(
        md5(concat_ws(" ", "level", template)).alias("template_id"),
        "level",
        template.alias("template"),
        "events",
        "first_seen",
        "last_seen",
        "example_event_id",
        is_failure.alias("is_failure"),
        (col("first_seen") >= timestamp_literal(now - new_within)).alias("is_new"),
    )
