"""Extract fields from log messages. Each extractor returns null if its field is missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    create_map,
    length,
    lit,
    nullif,
    regexp_extract,
    split,
    substr,
    substring_index,
    when,
)

from tablesync.functions.times import ISO_SECONDS_PATTERN
from tablesync.functions.values import map_put

_SEPARATOR = r"[ \t]+"
_WORD = r"[^ \t\r\n]+"
_LEVEL = r"\A\[(DEBUG|INFO|WARNING|ERROR|CRITICAL)\]"
_NUMBER = r"(\d+(?:\.\d+)?)"

# Supported formats: runtime lines, level-prefixed lines, and level-prefixed lines with tags.
RUNTIME_LINE_PATTERN = rf"\A(START|END|REPORT) RequestId: ({_WORD})"
REPORT_DURATION_PATTERN = (
    rf"\AREPORT RequestId: {_WORD}{_SEPARATOR}Duration: {_NUMBER} ms"
)
LEVELLED_LINE_PATTERN = rf"(?s){_LEVEL}{_SEPARATOR}({ISO_SECONDS_PATTERN}\.\d{{3}}Z){_SEPARATOR}({_WORD})(?:{_SEPARATOR}(.+))?"
TAGGED_LINE_PATTERN = rf"(?s){_LEVEL}{_SEPARATOR}{_WORD}{_SEPARATOR}{_WORD}{_SEPARATOR}\[(\w+)\](?: \[(\w+)\])?(?: (.*))?\z"
RUN_ID_MARKER = " run_id="


def _extract_group(message: Column, pattern: str, group_index: int) -> Column:
    return nullif(regexp_extract(message, pattern, group_index), lit(""))


def extract_runtime_type(message: Column) -> Column:
    """Extract the runtime line type: START, END or REPORT."""
    return _extract_group(message, RUNTIME_LINE_PATTERN, 1)


def extract_runtime_request_id(message: Column) -> Column:
    """Extract the request id from a START, END or REPORT line."""
    return _extract_group(message, RUNTIME_LINE_PATTERN, 2)


def duration_ms(message: Column) -> Column:
    """Extract the invocation duration in milliseconds from a REPORT line."""
    return _extract_group(message, REPORT_DURATION_PATTERN, 1).cast("double")


def extract_report_metric(message: Column, metric: str, unit: str) -> Column:
    """Extract the number from the first ``<metric>: <number> <unit>`` in the message."""
    return _extract_group(message, f"{metric}: {_NUMBER} {unit}", 1).cast("double")


def billed_ms(message: Column) -> Column:
    """Extract the first billed duration in the message, in milliseconds."""
    return extract_report_metric(message, "Billed Duration", "ms")


def logged_at(message: Column) -> Column:
    """Extract a level-prefixed line's timestamp. The line is valid only if the timestamp parses."""
    return _extract_group(message, LEVELLED_LINE_PATTERN, 2).try_cast("timestamp")


def parse_levelled_line(message: Column) -> dict[str, Column]:
    """Extract ``level``, ``request_id`` and ``text`` from a level-prefixed line."""
    groups = {"level": 1, "request_id": 3, "text": 4}
    return {
        name: _extract_group(message, LEVELLED_LINE_PATTERN, index)
        for name, index in groups.items()
    }


def parse_tagged_line(message: Column) -> dict[str, Column]:
    """Extract ``component``, ``step`` and ``details`` from ``... [component] [step] details``."""
    groups = {"component": 2, "step": 3, "details": 4}
    return {
        name: _extract_group(message, TAGGED_LINE_PATTERN, index)
        for name, index in groups.items()
    }


def parse_key_value_pairs(details: Column) -> Column:
    """Parse ``key=value, key=value`` into a map.

    Values may contain commas. For duplicate keys, the last value is kept.
    """
    pairs = F.filter(split(details, r", (?=\w+=)"), lambda pair: pair.rlike(r"\A\w+="))

    def add_pair(acc: Column, pair: Column) -> Column:
        key = substring_index(pair, "=", 1)
        return map_put(acc, key, substr(pair, length(key) + 2))

    return aggregate(pairs, create_map().cast("map<string,string>"), add_pair)


def is_error(message: Column) -> Column:
    """Return true if the message starts with the ERROR or CRITICAL level."""
    return message.startswith("[ERROR]") | message.startswith("[CRITICAL]")


def extract_run_id(message: Column) -> Column:
    """Extract the id after the first `` run_id=``. The leading space excludes ``parent_run_id``."""
    run_id = regexp_extract(message, rf"{RUN_ID_MARKER}([^, \t\r\n]*)", 1)
    return when(message.contains(RUN_ID_MARKER), run_id)
