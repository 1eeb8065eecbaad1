"""Landed XML feed files: ``<feed><record><column>value</column>...</record>...</feed>``.

Files are split into records by a strict XML parser, because ``from_xml`` stops at the end of the
first root element and so accepts a damaged or doubled file while silently losing its later records.
Typing and validation are Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    replace,
    size,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import from_arrow_type

from tablesync.functions import json
from tablesync.functions.times import parse_timestamp_ntz
from tablesync.functions.values import WHITESPACE, any_of, first_match, if_blank
from tablesync.operators.joins import without_keys
from tablesync.operators.ledger import JOB
from tablesync.sources.folders import Folder

RECORD_TAG = "record"
FILE_TYPE = "XML"

LOADED = "loaded"
BAD_RECORD = "bad_record"
BAD_FILE = "bad_file"
NOT_CONFIGURED = "not_configured"

_RECORDS_PER_BATCH = 10_000
_LANDING_PATH_PATTERN = r"/job_id=([^/]*)/job_type=([^/]*)/(-?\d+)\.xml\z"
# Matches a tag, or the entity reference from which an element was expanded.
_MARKUP_PATTERN = re.compile(rb"""<(?:"[^"]*"|'[^']*'|[^>"'])*>|&[^;]*;""")


def _parse_landing_path(uri: Column) -> list[Column]:
    """Extract the file ID and job key from a landing URI. Non-matching URIs fail the query."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path_error = raise_error(concat(lit("not a landed feed file: "), uri))
    file_id = when(
        uri.rlike(_LANDING_PATH_PATTERN), regexp_extract(uri, _LANDING_PATH_PATTERN, 3)
    )
    # Decode twice: the folder name is percent-encoded, and the URI encodes it again.
    job_columns = [
        percent_decode(
            percent_decode(regexp_extract(uri, _LANDING_PATH_PATTERN, group))
        ).alias(name)
        for group, name in enumerate(JOB, start=1)
    ]
    return [file_id.otherwise(path_error).cast("long").alias("file_id"), *job_columns]


def read_landing_files(landing: Folder) -> DataFrame:
    """Read files landed as ``job_id=J/job_type=T/<file id>.xml``, one row per file.

    Spark lists empty files but does not read them, so they are added from the file listing with an
    empty ``body`` and a null ``landed_at``.
    """
    reader = landing.spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.xml"
    )
    files = reader.load(landing.path, format="binaryFile")
    non_empty_files = files.select(
        *_parse_landing_path(col("_metadata.file_path")),
        col("modificationTime").alias("landed_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )
    listing = pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
    listed_files = landing.spark.createDataFrame(listing).select(
        *_parse_landing_path(col("uri"))
    )
    empty_files = without_keys(
        listed_files, non_empty_files, listed_files.columns
    ).withColumn("body", lit(""))
    return non_empty_files.unionByName(empty_files, allowMissingColumns=True)


def get_feed_targets(configs: DataFrame) -> DataFrame:
    """Return the jobs configured with an XML source, with their ``output_folders``."""
    params = configs.select(*JOB, json.parse_strict("job_param").alias("param"))
    output_names = json.names(json.get_variant_at_path("param", "output"))
    folders = when(size(output_names) > 0, output_names).otherwise(array("job_type"))
    xml_jobs = params.where(
        json.get_string_at_path("param", "source.file_type") == FILE_TYPE
    )
    return xml_jobs.select(*JOB, folders.alias("output_folders"))


class _RecordReader:
    """Collects the raw XML and child element values of each record under the document root.

    A child's value is the concatenation of its direct text nodes; nested elements are ignored.
    """

    def __init__(self, body: str, columns: Sequence[str]):
        self._source = body.encode()
        self._columns = columns
        self._records: list[tuple] = []
        self._open: list[str] = []
        self._texts: dict[str, str] = {}
        self._namespace, self._start = "", 0
        self._parser = expat.ParserCreate("utf-8", "}")

    def read(self) -> list[tuple]:
        """Return each record's number, raw XML and values. Raise ``ExpatError`` if malformed."""
        parser = self._parser
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = self._enter, self._leave
        parser.CharacterDataHandler = self._add_text
        parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = self._refuse
        parser.Parse(self._source, True)
        return self._records

    def _enter(self, tag: str, _: dict) -> None:
        if not self._open:
            self._namespace = tag[: tag.rfind("}") + 1]
        elif len(self._open) == 1:
            self._start, self._texts = self._parser.CurrentByteIndex, {}
        elif len(self._open) == 2:
            self._texts[tag] = ""
        self._open.append(tag)

    def _add_text(self, text: str) -> None:
        if len(self._open) == 3:
            self._texts[self._open[2]] += text

    def _leave(self, tag: str) -> None:
        self._open.pop()
        if len(self._open) == 1 and tag == self._namespace + RECORD_TAG:
            end_match = _MARKUP_PATTERN.match(self._source, self._start)
            if not end_match[0].endswith((b"/>", b";")):
                end_match = _MARKUP_PATTERN.match(
                    self._source, self._parser.CurrentByteIndex
                )
            raw_text = self._source[self._start : end_match.end()].decode()
            values = [self._texts.get(self._namespace + name) for name in self._columns]
            self._records.append((len(self._records) + 1, raw_text, *values))

    def _refuse(self, *_: object) -> None:
        raise expat.ExpatError("an entity is not defined in the file")


def _records(body: str, columns: Sequence[str]) -> list[tuple]:
    """Parse a file into records. A malformed file yields one row, numbered 0, with its body."""
    try:
        return _RecordReader(body, columns).read()
    except expat.ExpatError:
        return [(0, body, *[None] * len(columns))]


def _split_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode ``body`` into one row per record: ``record_no``, ``raw_text`` and string columns."""
    string_columns = ["raw_text", *columns]
    record_type = pa.struct(
        [("record_no", pa.int32()), *[(name, pa.string()) for name in string_columns]]
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = (
                (row_index, record)
                for row_index, body in enumerate(batch["body"])
                for record in _records(body.as_py() or "", columns)
            )
            while chunk := list(islice(parsed, _RECORDS_PER_BATCH)):
                row_indices, records = zip(*chunk)
                file_metadata = batch.drop_columns("body").take(pa.array(row_indices))
                yield file_metadata.append_column(
                    "record", pa.array(records, record_type)
                )

    metadata_schema = files.drop("body").schema
    output_schema = StructType(
        [*metadata_schema, StructField("record", from_arrow_type(record_type))]
    )
    return files.mapInArrow(parse_batches, output_schema).select(
        *metadata_schema.names, "record.*"
    )


def _try_cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null unless it matches the type's exact format."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp_ntz(text)
    return text.try_cast(data_type)


def parse_feeds(files: DataFrame, schema: str, required: str) -> DataFrame:
    """Parse each file's ``body`` into typed records, keeping the file's other columns.

    Adds ``record_no``, ``outcome``, the schema's columns and, for rejected rows, ``raw_text``.
    A record is rejected if the required column is missing or a value fails to cast. A malformed
    file yields a single row numbered 0.
    """
    fields = StructType.fromDDL(schema)
    trimmed_columns = {
        name: if_blank(btrim(name, lit(WHITESPACE)), None) for name in fields.names
    }
    typed_columns = {
        f"_{field.name}": _try_cast_strict(col(field.name), field.dataType)
        for field in fields
    }
    cast_failed = any_of(isnotnull(name) & isnull(f"_{name}") for name in fields.names)
    rejection_rules = [
        (col("record_no") == 0, BAD_FILE),
        (isnull(required) | cast_failed, BAD_RECORD),
    ]
    is_loaded = col("outcome") == LOADED
    return (
        _split_files(files, fields.names)
        .withColumns(trimmed_columns)
        .withColumns(typed_columns)
        .withColumn("outcome", first_match(rejection_rules, LOADED))
        .withColumns({name: when(is_loaded, col(f"_{name}")) for name in fields.names})
        .withColumn("raw_text", when(~is_loaded, col("raw_text")))
        .drop(*typed_columns)
    )
